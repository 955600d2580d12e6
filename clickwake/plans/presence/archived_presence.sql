SELECT * EXCLUDE (side) FROM presence WHERE side = 'archive'
