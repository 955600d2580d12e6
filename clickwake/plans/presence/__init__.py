"""Member presence: which members are online and whether they are at their assigned store."""
