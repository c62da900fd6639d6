WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT * FROM stays
