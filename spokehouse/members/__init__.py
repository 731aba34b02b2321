"""Member analytics based on account and plan history."""
