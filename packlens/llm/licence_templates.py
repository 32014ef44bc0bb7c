"""Licence notice templates used by the licence scanner."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

# Applied to lowercased text: any ASCII character other than a letter or digit separates words.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Kelvin sign would lowercase to ASCII "k", so it is first replaced with a non-ASCII kappa.
KELVIN_SIGN, KAPPA = "\u212a", "\u03ba"


@dataclass(frozen=True)
class LicenceTemplate:
    """The text of a licence notice and the key phrases that a match must contain verbatim.

    If ``key_phrases`` is empty, the whole text is the key phrase. Each occurrence of the first key
    phrase is a candidate match, which is rejected if a phrase in ``unless`` occurs nearby.
    """

    label: str
    text: str
    key_phrases: Sequence[str] = ()
    unless: Sequence[str] = ()

    def __post_init__(self):
        padded_text = f" {' '.join(self.words)} "
        if not all(
            phrase and f" {' '.join(phrase)} " in padded_text for phrase in self.phrases
        ):
            raise ValueError(f"the template for {self.label} must hold its key phrases")

    @property
    def words(self) -> list[str]:
        return _words(self.text)

    @property
    def phrases(self) -> list[list[str]]:
        return [_words(phrase) for phrase in self.key_phrases or [self.text]]

    @property
    def exclusions(self) -> list[list[str]]:
        return [_words(phrase) for phrase in self.unless]

    @property
    def anchor(self) -> int:
        """The word offset of the first key phrase in the template."""
        words, first_phrase = self.words, self.phrases[0]
        return next(
            i
            for i in range(len(words))
            if words[i : i + len(first_phrase)] == first_phrase
        )

    @property
    def slack(self) -> int:
        """The number of extra words to search on each side, to allow for insertions."""
        if self.key_phrases:
            return max(6, len(self.words) // 2)
        return max(map(len, self.exclusions), default=1) - 1


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.replace(KELVIN_SIGN, KAPPA).lower())


# Name-only templates for the most common licence families.
NAME_TEMPLATES = (
    LicenceTemplate("gpl", "GNU General Public License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("mit", "MIT License"),
)

NEGATION_PHRASES = (
    "not licensed",
    "not released",
    "not distributed",
    "no longer licensed",
)

# Creative Commons restrictions beyond attribution, with their spellings across licence versions.
CC_RESTRICTIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
}

SPDX_TAG = "SPDX-License-Identifier:"
# Each label is a full SPDX identifier or the common prefix of a licence family's identifiers.
SPDX_LABELS = (
    "agpl",
    "apache-2.0",
    "bsd",
    "epl",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "lgpl",
    "mit",
    "mpl-2.0",
    "unlicense",
)


def _expand_restriction_names(*codes: str) -> list[str]:
    return ["-".join(names) for names in product(*map(CC_RESTRICTIONS.get, codes))]


def _build_restricted_cc_templates(*codes: str) -> list[LicenceTemplate]:
    """Build templates for a CC licence's short and long names, excluding its stricter variants."""
    stricter_variants = [("nc", "sa"), ("nc", "nd")] if codes == ("nc",) else []
    label = "-".join(["cc-by", *codes])
    name_format = "Creative Commons Attribution-{}"
    exclusions = [
        name
        for variant in stricter_variants
        for name in _expand_restriction_names(*variant)
    ]
    return [
        LicenceTemplate(
            label, label, unless=["-".join(variant) for variant in stricter_variants]
        ),
        *(
            LicenceTemplate(label, name_format.format(name), (), exclusions)
            for name in _expand_restriction_names(*codes)
        ),
    ]


# Common licence notices, taken from the published licence texts.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
        NEGATION_PHRASES,
    ),
    LicenceTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
        NEGATION_PHRASES,
    ),
    LicenceTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
        NEGATION_PHRASES,
    ),
    LicenceTemplate(
        "gpl-2.0",
        "the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public",),
    ),
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public",),
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenceTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
        (
            *NEGATION_PHRASES,
            *(name for names in CC_RESTRICTIONS.values() for name in names),
        ),
    ),
    *_build_restricted_cc_templates("nc"),
    *_build_restricted_cc_templates("sa"),
    *_build_restricted_cc_templates("nd"),
    *_build_restricted_cc_templates("nc", "sa"),
    *_build_restricted_cc_templates("nc", "nd"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenceTemplate(label, f"{SPDX_TAG} {label}", (SPDX_TAG, label))
        for label in SPDX_LABELS
    ),
)
