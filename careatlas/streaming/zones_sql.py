"""DuckDB reference query for the final contents of the zone density table."""

from careatlas.plans.shared_sql import RATED_CTE

STREAM_ZONE_DENSITY = f"WITH {RATED_CTE} SELECT ville, specialite_clean, nb_medecins, ism, statut, desert FROM rated"
