WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}, {{distribution}}
SELECT * FROM dist
