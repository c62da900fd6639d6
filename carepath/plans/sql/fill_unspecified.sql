WITH {{dimension}}
SELECT * FROM filled
