WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}, {{distribution}}
SELECT category, sub_category, origin_first AS origin, count(*)::BIGINT AS stays FROM pairs GROUP BY ALL
