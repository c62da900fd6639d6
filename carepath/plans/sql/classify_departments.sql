WITH {{dimension}}
SELECT * FROM classified
