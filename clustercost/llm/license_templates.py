"""Default license name and notice templates for license scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Matching ignores case and punctuation.

    A match must contain all ``key_phrases``. Its matched words must account for at least
    ``min_score`` of the template's weight, each within ``slack`` words of its expected position.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_score: float = 0.8
    slack: int = 3


def _make_name_template(label: str, phrase: str) -> LicenseTemplate:
    return LicenseTemplate(phrase, label, phrase, (phrase,), min_score=1.0, slack=0)


# Names of the main license families, matched as contiguous phrases.
FAMILY_NAMES = (
    _make_name_template("gpl", "gnu general public license"),
    _make_name_template("apache", "apache license"),
    _make_name_template("cc-by", "cc by"),
    _make_name_template("mit", "mit license"),
)

# Names of variants whose terms differ from their family's.
VARIANT_NAMES = (
    _make_name_template("agpl", "gnu affero general public license"),
    _make_name_template("lgpl", "gnu lesser general public license"),
    _make_name_template("cc-by-nc", "cc by nc"),
    _make_name_template("cc-by-nd", "cc by nd"),
    _make_name_template("cc-by-sa", "cc by sa"),
    _make_name_template("cc0-1.0", "cc0 1.0"),
)

# The opening words of each license's standard notice.
NOTICES = (
    LicenseTemplate(
        "apache-2.0 notice",
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
        min_score=0.7,
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0 statement",
            f"gpl-{version}.0",
            f"under the GNU General Public License, version {version}",
            ("gnu general public", f"version {version}"),
        )
        for version in (2, 3)
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0 notice",
            f"gpl-{version}.0",
            "is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation, either "
            f"version {version} of the License",
            ("gnu general public", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("with or without modification", "are permitted"),
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0 notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public", "2.0"),
    ),
    LicenseTemplate(
        "unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "creative commons notice",
        "cc-by",
        "is licensed under a Creative Commons Attribution",
        ("creative commons attribution",),
        min_score=0.7,
    ),
)

TEMPLATES = (*FAMILY_NAMES, *VARIANT_NAMES, *NOTICES)
