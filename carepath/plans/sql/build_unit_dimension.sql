WITH {{dimension}}
SELECT * FROM dim
