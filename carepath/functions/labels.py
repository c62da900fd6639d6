"""Display names: category relabels per output and report column titles."""

from __future__ import annotations

# Category relabels of each output. Replacements are exact and whole-value;
# the lookup's ' PNEUMOLOGY' carries a leading space on purpose.
FLOW_RELABEL = {" PNEUMOLOGY": "PULMONOLOGY", "SSR": "REHABILITATION"}
FIRST_CODED_RELABEL = {" PNEUMOLOGY": "PULMONOLOGY", "GYNECOLOGY": "OBSTETRICS AND GYNECOLOGY"}
REPORT_RELABEL = {" PNEUMOLOGY": "PULMONOLOGY"}

# Report column titles of the study labels.
LABEL_TITLES = {
    "VTE": "VTE",
    "PE": "PE (+/- DVT)",
    "DVT": "DVT",
    "DVT_without_superficial": "DVT without superficial",
    "DVT_lower_limb": "Lower limb DVT",
    "DVT_lower_limb_without_superficial": "Lower limb DVT without superficial",
    "DVT_cerebral": "DVT cerebral",
    "DVT_portal_vein": "DVT portal vein",
    "DVT_nonspecific_location": "DVT non specific location",
    "DVT_other_location": "DVT other location",
}
# The all-inpatients report titles two location labels differently.
ALL_INPATIENT_TITLES = dict(LABEL_TITLES, DVT_portal_vein="Portal vein DVT",
                            DVT_cerebral="Cerebral DVT")

# Step-2 departments pooled into OTHER in every pathway mode.
MINOR_DEPARTMENTS = ("RHEUMATOLOGY", "GYNECOLOGY", "NEPHROLOGY")
# Discharge statuses that may end a pathway.
STATUSES = ("HOME", "DEATH", "SSR", "PSY", "OTHER DISCHARGE")
# Destinations after emergency that get their own stratum, and the overall one.
DESTINATIONS = ("INTERNAL MEDICINE", "CARDIOVASCULAR", "INTENSIVE CARE", "HOME",
                "GASTROENTEROLOGY", "PULMONOLOGY", "GERIATRICS", "SURGERY")
STRATA_ORDER = ("EMERGENCY", "INTERNAL MEDICINE", "CARDIOVASCULAR", "INTENSIVE CARE",
                "GASTROENTEROLOGY", "SURGERY", "GERIATRICS", "PULMONOLOGY", "HOME")

# Coding-origin labels of the department distribution.
ORIGIN_EMERGENCY = "Coded in an emergency department"
ORIGIN_DEPARTMENT = "Coded in the department"
ORIGIN_OTHER = "Coded in an other department"
