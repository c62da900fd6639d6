WITH {{dimension}}
SELECT * FROM stacked
