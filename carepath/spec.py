"""Study definitions: code sets, eligibility and label rules as plain data.

A study is a frozen value. Operators read it to build their predicates, so a
new study (another disease, another period) is a new ``Study`` and no code
changes. ``BROAD`` and ``NARROW`` are the two thromboembolism studies.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# ICD-10 codes (without dot) of each thromboembolism code set, as configured
# for the study: pulmonary embolism, then deep vein thrombosis by location.
PE_CODES = ("I26", "I260", "I269")
DVT_LOWER_LIMB_CODES = ("I80", "I800", "I801", "I802", "I803", "O223", "O871", "I822")
DVT_PORTAL_VEIN_CODES = ("I81", "K751", "I820")
DVT_CEREBRAL_CODES = ("G08", "I676", "O225", "O873")
DVT_NONSPECIFIC_LOCATION_CODES = (
    "I808", "I809", "I821", "O222", "I82", "I823", "I828", "I829", "O229", "T828", "O228",
)
# Code that is a deep vein thrombosis but belongs to no location set.
DVT_EXTRA_CODES = ("G951",)
# Superficial lower-limb thrombosis, left out of the "without superficial" sets.
SUPERFICIAL_CODES = ("I800",)
# ICD-10 prefixes that mark a cancer diagnosis.
CANCER_PREFIXES = ("C", "D0", "D37", "D38", "D39", "D4")

_DVT_CODES = (
    DVT_LOWER_LIMB_CODES + DVT_PORTAL_VEIN_CODES + DVT_CEREBRAL_CODES
    + DVT_NONSPECIFIC_LOCATION_CODES + DVT_EXTRA_CODES
)


def _without(codes: tuple[str, ...], removed: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(c for c in codes if c not in removed)


# Code sets in their fixed output order.
THROMBOEMBOLISM_SETS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("VTE", _DVT_CODES + PE_CODES),
    ("PE", PE_CODES),
    ("DVT", _DVT_CODES),
    ("DVT_without_superficial", _without(_DVT_CODES, SUPERFICIAL_CODES)),
    ("DVT_lower_limb", DVT_LOWER_LIMB_CODES),
    ("DVT_lower_limb_without_superficial", _without(DVT_LOWER_LIMB_CODES, SUPERFICIAL_CODES)),
    ("DVT_nonspecific_location", DVT_NONSPECIFIC_LOCATION_CODES),
    ("DVT_portal_vein", DVT_PORTAL_VEIN_CODES),
    ("DVT_cerebral", DVT_CEREBRAL_CODES),
)


@dataclass(frozen=True)
class Study:
    """One study: which records count, which stays are eligible, how labels combine."""

    name: str
    diag_types: tuple[str, ...] = ("DP", "DR", "DAS")
    diag_source: str | None = None
    stay_source: str | None = "EHR"
    min_age: float = 18.0
    period_start: str = "2018-01-01 00:00:00"
    period_end: str = "2020-01-01 00:00:00"
    code_sets: tuple[tuple[str, tuple[str, ...]], ...] = THROMBOEMBOLISM_SETS
    index_set: str = "VTE"
    cancer_prefixes: tuple[str, ...] = CANCER_PREFIXES
    # A stay with the dominant set loses the dominated sets, in each scope.
    dominant_set: str = "PE"
    dominated_sets: tuple[str, ...] = (
        "DVT", "DVT_without_superficial", "DVT_lower_limb",
        "DVT_lower_limb_without_superficial", "DVT_nonspecific_location",
        "DVT_portal_vein", "DVT_cerebral",
    )
    # Residual label: index set present and none of the excluded sets.
    residual_label: str = "DVT_other_location"
    residual_excludes: tuple[str, ...] = ("PE", "DVT_lower_limb")
    anchor_category: str = "EMERGENCY"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def set_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.code_sets)

    @property
    def label_names(self) -> tuple[str, ...]:
        """Code sets followed by the residual label: the ten study labels."""
        return self.set_names + (self.residual_label,)

    def codes(self, set_name: str) -> tuple[str, ...]:
        return dict(self.code_sets)[set_name]

    def with_(self, **changes) -> "Study":
        return replace(self, **changes)


# Broad study: principal, related and associated diagnoses from any source.
BROAD = Study(name="broad")
# Narrow study: principal diagnoses from the billing source only.
NARROW = Study(name="narrow", diag_types=("DP",), diag_source="CLAIMS")

# Scopes in which stay labels are judged.
SCOPES = ("any", "emergency", "emergency_first")
