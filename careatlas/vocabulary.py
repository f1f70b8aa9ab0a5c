"""Placeholder values and column groups shared across the practitioner directory."""

# Defaults for a missing town or address, a missing district and a missing specialty.
UNSPECIFIED = "Non spécifiée"
UNKNOWN_DISTRICT = "Autre/Inconnu"
GENERALIST = "Généraliste"

# Source websites, most trusted first, mapped to the origin used to resolve their relative URLs.
SITE_ORIGINS = {
    "a": "https://a.example",
    "b": "https://b.example",
    "c": "https://c.example",
}
SITES = tuple(SITE_ORIGINS)

# String columns of a raw listing.
LISTING_FIELDS = (
    "nom_professionnel",
    "profile_url",
    "specialite",
    "ville",
    "adresse_complete",
    "latitude",
    "longitude",
)
COORDINATES = ("latitude", "longitude")

# Grouping keys: a zone is a (town, specialty) pair, and a district zone adds the district.
ZONE = ("ville", "specialite_clean")
DISTRICT_ZONE = (*ZONE, "quartier_clean")
