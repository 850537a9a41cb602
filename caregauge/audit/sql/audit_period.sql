-- The first and the last instant of the audited period.
SELECT TIMESTAMP '2015-01-01' AS opens, TIMESTAMP '2016-01-01' AS closes
