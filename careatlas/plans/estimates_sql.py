"""DuckDB SQL for the zone size percentiles."""

from careatlas.plans.shared_sql import ZONE_COUNT_PER_ROW_CTE

APPROX_SATURATION_CUTOFFS = f"""
WITH {ZONE_COUNT_PER_ROW_CTE},
cutoffs(pct, cutoff) AS (
    SELECT 50, quantile_disc(zone_count, 0.5) FROM counted_rows
    UNION ALL SELECT 75, quantile_disc(zone_count, 0.75) FROM counted_rows
)
SELECT pct, (SELECT count(*) FROM counted_rows) AS n_rows, cutoff,
       (SELECT count(*) FROM counted_rows WHERE zone_count >= cutoff) AS saturated_rows
FROM cutoffs
"""
