"""Lookup values and thresholds used by the ticket cleaning rules. Aliases are lowercase."""

# Canonical categories and their aliases. The order breaks ties between partial matches.
CATEGORY_ALIASES = {
    "HVAC": (
        "hvac",
        "a/c",
        "ac",
        "hvac system",
        "air conditioning",
        "heating/cooling",
        "heating cooling",
        "climate control",
    ),
    "Electrical": ("electrical", "electrical systems", "elec", "power", "power issue"),
    "Plumbing": ("plumbing", "plumbing issue", "water/plumbing", "water issue"),
    "Fire Safety": ("fire safety", "fire/safety", "fire alarm", "sprinkler"),
    "Elevator": ("elevator", "elevator/escalator", "vertical transport", "lift"),
    "Security": ("security", "security systems", "badge/access", "access control"),
    "Cleaning": ("cleaning", "janitorial", "housekeeping"),
    "IT/Network": ("it/network", "network", "connectivity", "it", "wifi", "it support"),
    "Pest Control": ("pest control", "pest", "exterminator"),
    "General": ("other", "misc", "general", "general maintenance", "maintenance"),
}
CATEGORIES = tuple(CATEGORY_ALIASES)
DEFAULT_CATEGORY = "General"

# Canonical priority levels and their aliases.
PRIORITY_ALIASES = {
    "Critical": ("critical", "crit", "urgent!!!"),
    "High": ("high", "hi"),
    "Medium": ("medium", "med", "normal"),
    "Low": ("low", "lo"),
}

# Known submitters and their aliases, used when a help desk has no alias table.
SUBMITTER_ALIASES = {
    "John Smith": ("john smith", "j. smith"),
    "Jane Doe": ("jane doe", "j. doe"),
    "David Kim": ("david kim", "d. kim"),
    "Lisa Chen": ("lisa chen", "l. chen"),
    "Robert Martinez": ("robert martinez", "r. martinez", "bob martinez"),
    "Michael Johnson": ("michael johnson", "m. johnson", "mike johnson"),
    "Chris Taylor": ("chris taylor", "c. taylor"),
    "Sarah Williams": ("sarah williams", "s. williams"),
    "Emily Brown": ("emily brown", "e. brown"),
    "Pat Anderson": ("pat anderson",),
    "Jordan Rivera": ("jordan rivera",),
    "Sam Jackson": ("sam jackson",),
    "Karen Lee": ("karen lee", "k. lee"),
    "Tom Wilson": ("tom wilson", "t. wilson"),
    "Alex Garcia": ("alex garcia", "a. garcia"),
    "Nancy White": ("nancy white",),
}

# Values that mark a record as a test or a system entry.
JUNK_SUBMITTERS = ("test", "admin", "system")
JUNK_CATEGORIES = ("delete me", "test", "asdf")

# Placeholders that users enter in a label field when the value is unknown.
PLACEHOLDERS = ("", "unknown", "???")

# Statuses that count as resolved.
RESOLVED_STATUSES = ("resolved", "closed")

# Sentinel value of SLA hours that the help desk uses for "no SLA".
NO_SLA = 999

# A longer category is a misplaced description; a shorter description is uninformative.
MAX_CATEGORY_LENGTH = 50
MIN_DESCRIPTION_LENGTH = 20

# Strings that spreadsheet and DataFrame tools write for a missing value. Case-sensitive.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Synthetic ID for a ticket with a missing ID, built from its sequence number among such tickets.
SYNTHETIC_ID_FORMAT = "TKT-SYNTH-%04d"

# Report labels for a missing grouping key and for the grand total.
UNKNOWN = "Unknown"
ALL = "ALL"
