"""Deployment settings shared by the reports."""

from __future__ import annotations

from dataclasses import dataclass

# Unit factors used throughout the reports.
MILES_PER_METRE = 0.00062
LB_PER_KG = 2.20462

# The sensed modes reported under their own name; anything else is OTHER.
SENSED_MODES = ("WALKING", "BICYCLING", "IN_VEHICLE", "AIR_OR_HSR", "UNKNOWN", "INVALID")

# Label keys of a trip's user input.
LABEL_KEYS = ("mode_confirm", "purpose_confirm", "replaced_mode")

# A share at or below this percent is folded into the "other" category.
FOLD_PERCENT = 2.0


@dataclass(frozen=True)
class Deployment:
    """Settings of one deployment.

    studied_mode: the mode whose adoption a program studies (e.g. an e-bike).
    include_testers: keep users whose token marks them as testers.
    beacon_only: a Bluetooth fleet whose trips are moded by beacon distances.
    survey_labels: trips are labelled through a per-trip survey (None: detect
        it from the trips).
    is_program: a program (as opposed to a study); studied-mode reports need one.
    metric_units: report kilometres and kilograms in place of miles and pounds,
        in the same columns.
    """

    studied_mode: str = "e-bike"
    include_testers: bool = False
    beacon_only: bool = False
    survey_labels: bool | None = None
    is_program: bool = True
    metric_units: bool = False
