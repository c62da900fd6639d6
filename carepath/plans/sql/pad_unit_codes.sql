WITH {{dimension}}
SELECT * FROM padded
