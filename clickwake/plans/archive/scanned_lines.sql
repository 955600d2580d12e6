SELECT * EXCLUDE (pieces) FROM delivered
