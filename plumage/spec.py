"""Fixed layout of the wide checklist record and the trainer's feature choice.

A data line is one comma-separated record of 1,657 fields: positions 0-18 are
checklist fields, 19-952 hold one count per species, 953-1015 the core
covariates and 1016-1656 the extended covariates.  Fields are addressed by
position, because names repeat across the three blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Field 0 of a header line.
HEADER_TOKEN = "SAMPLING_EVENT_ID"

# Markers for a missing value: "?" (unknown) and "X" (seen, not counted).
MISSING_MARKERS = ("?", "X")

# Position of the default target species count.
DEFAULT_TARGET = 26

# First and last species count positions, and the block sizes in fields.
SPECIES_FIRST, SPECIES_LAST = 19, 952
CHECKLIST_FIELDS, CORE_FIELDS, EXTENDED_FIELDS = 953, 63, 641
FULL_FIELDS = CHECKLIST_FIELDS + CORE_FIELDS + EXTENDED_FIELDS

# The sixteen feature fields in slot order: (position, column name).
FEATURES = (
    (2, "latitude"),
    (3, "longitude"),
    (5, "month"),
    (6, "day"),
    (12, "effort_hrs"),
    (13, "effort_distance_km"),
    (14, "effort_area_ha"),
    (16, "number_observers"),
    (955, "pop00_sqmi"),
    (960, "bcr"),
    (962, "omernik_l3_ecoregion"),
    (963, "caus_temp_avg"),
    (964, "caus_temp_min"),
    (965, "caus_temp_max"),
    (966, "caus_prec"),
    (967, "caus_snow"),
)

# Features the decision tree treats as categories, with their arity
# (largest code plus one; code 0 stands for an imputed value).
CATEGORICAL_ARITY = {"month": 13, "day": 367, "bcr": 38, "omernik_l3_ecoregion": 121}

# Checklist fields kept by the typed ingest: (position, column name).
FACT_FIELDS = (
    (0, "sampling_event_id"),
    (1, "loc_id"),
    (2, "latitude"),
    (3, "longitude"),
    (4, "year"),
    (6, "day"),
    (11, "count_type"),
    (15, "observer_id"),
)

# Field counts of a complete record: checklist block only, with the core
# covariates, and with both covariate blocks.
COMPLETE_FIELD_COUNTS = (CHECKLIST_FIELDS, CHECKLIST_FIELDS + CORE_FIELDS, FULL_FIELDS)


@dataclass(frozen=True)
class FeatureSpec:
    """Which fields feed the models and how they are read.

    ``features`` are (position, name) pairs in slot order, ``target`` the
    position of the species count that becomes the label, ``arities`` the
    categorical features with their number of codes.
    """

    target: int = DEFAULT_TARGET
    features: tuple = FEATURES
    arities: dict = field(default_factory=lambda: dict(CATEGORICAL_ARITY))
    markers: tuple = MISSING_MARKERS
    header_token: str = HEADER_TOKEN

    def __post_init__(self):
        positions = [p for p, _ in self.features]
        if self.target in positions:
            raise ValueError(
                f"target position {self.target} is also a feature position; "
                "pick a species column instead"
            )
        if self.target < 0:
            raise ValueError(f"target position must be non-negative, got {self.target}")
        unknown = set(self.arities) - set(self.names)
        if unknown:
            raise ValueError(f"categorical features not in the feature list: {sorted(unknown)}")

    @property
    def names(self) -> list[str]:
        return [n for _, n in self.features]

    @property
    def positions(self) -> list[int]:
        return [p for p, _ in self.features]

    @property
    def last_position(self) -> int:
        """Highest field position the trainer reads."""
        return max(self.positions + [self.target])

    def slot(self, name: str) -> int:
        return self.names.index(name)

    def with_target(self, target: int) -> "FeatureSpec":
        return FeatureSpec(target, self.features, dict(self.arities), self.markers, self.header_token)
