"""Storage for scratch tables and published results on the shared file system."""
