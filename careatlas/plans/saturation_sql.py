"""DuckDB SQL queries for the saturation model's labels and mean features."""

from careatlas.plans.shared_sql import MODELING_CTE, ZONE_COUNT_PER_ROW_CTE

SATURATION_LABELS = f"""
WITH {ZONE_COUNT_PER_ROW_CTE}
SELECT row_id, zone_count, cutoff, (zone_count >= cutoff)::INT AS saturated
FROM counted_rows, (SELECT quantile_cont(zone_count, 0.75) AS cutoff FROM counted_rows)
"""

ZONE_MEAN_FEATURES = f"""
WITH {MODELING_CTE}
SELECT grain, ville, specialite_clean, quartier_clean, count(*) AS n_rows, avg(spec_code) AS mean_spec_code,
       avg(district_code) AS mean_district_code, avg(latitude_scaled) AS mean_latitude_scaled,
       avg(longitude_scaled) AS mean_longitude_scaled
FROM (SELECT 'district' AS grain, * FROM modeling
      UNION ALL SELECT 'specialty', * REPLACE ('' AS quartier_clean) FROM modeling
      UNION ALL SELECT 'town', * REPLACE ('' AS specialite_clean, '' AS quartier_clean) FROM modeling)
GROUP BY ALL
"""
