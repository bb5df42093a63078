"""Identity resolution across guests, devices and accounts."""
