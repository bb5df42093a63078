"""The three label sets of a profile: behaviour, purchases and demographics."""
