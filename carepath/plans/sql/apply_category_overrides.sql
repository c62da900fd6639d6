WITH {{dimension}}
SELECT * FROM overridden
