"""Reading inputs and writing or registering tables."""
