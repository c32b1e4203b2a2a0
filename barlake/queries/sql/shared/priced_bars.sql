-- The stored bars that price series are made of.
SELECT * FROM stored_bars WHERE close > 0
