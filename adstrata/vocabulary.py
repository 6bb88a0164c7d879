"""Field values used by the event feed. All comparisons are exact, including case and whitespace."""

# Values of event_name.
IMPRESSION = "Impression"
CLICK = "Click"
CONVERSION = "Downstream Conversion"
EVENT_NAMES = (IMPRESSION, CLICK, CONVERSION)

# Values of gender and income. Income bands are in ascending order.
GENDERS = ("Male", "Female")
INCOME_BANDS = ("25k and below", "25k - 50k", "50k - 75k", "75k - 99k", "100k+")

# Sentinel values that producers send for a missing gender or income, and for a missing region.
UNKNOWN = "unknown"
UNDEFINED_REGION = "undefined"

# Separators between region and country in the location of clean and rejected events.
CLEAN_SEPARATOR = " - "
REJECTED_SEPARATOR = "-"

# Maximum length of a string stored in a layer, in code points.
TEXT_LIMIT = 255
