WITH {{dimension}}
SELECT * FROM appended
