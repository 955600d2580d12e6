WITH incoming AS (SELECT * EXCLUDE (side) FROM presence WHERE side = 'topic')
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM presence_details ANTI JOIN incoming USING (dt, userid)
