"""Business constants and thresholds for Moroccan real estate listings."""

from dataclasses import dataclass

SALE = "vente"
RENTAL = "location"
TRANSACTIONS = (SALE, RENTAL)

# Placeholder for missing text where null cannot be used, and its report label for districts.
UNKNOWN = "unknown"
UNKNOWN_DISTRICT_LABEL = "Non spécifié"

# Maps patterns matched against standardized city names to canonical city names.
CITY_PATTERNS = {"casa": "casablanca"}

# Property type keywords to match in titles, in order of precedence.
TYPE_KEYWORDS = ("villa", "appartement", "terrain", "duplex", "bureau")

# Price classes (one per quartile) and surface classes, in ascending order.
PRICE_CLASSES = ("economique", "moyen", "haut_standing", "luxe")
SURFACE_CLASSES = ("petit", "moyen", "grand")

# Placeholder that advertisers enter for an undisclosed price, in MAD.
PLACEHOLDER_PRICE = 120

# Maximum anomaly percentage for a healthy segment.
EXPECTED_ANOMALY_PERCENT = 20


@dataclass(frozen=True)
class CleaningRules:
    """Configurable cleaning thresholds. Prices are in MAD and areas in square metres."""

    as_of_year: int = 2026
    iqr_multiplier: float = 1.5
    luxury_quantile: float = 0.99
    min_price: float = 5000
    min_surface: float = 15
    min_unit_price: float = 100
    max_surface_without_bathroom: float = 30
    max_surface_without_bedroom: float = 40
    surface_class_edges: tuple[float, float] = (80, 150)


DEFAULT_RULES = CleaningRules()
