"""Phrases and notice templates used to detect common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Notice text for the license ``label``. Templates in a ``family`` are similar, so only the best match is kept."""

    label: str
    family: str
    text: str


# (phrase, label) pairs for explicit mentions of a license.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Standard notices recommended by each license, and their common short forms.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation"
)
TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("apache", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("gpl", "gnu", _GNU_NOTICE.format("General")),
    LicenseTemplate("lgpl", "gnu", _GNU_NOTICE.format("Lesser General")),
    LicenseTemplate("agpl", "gnu", _GNU_NOTICE.format("Affero General")),
    LicenseTemplate("gpl", "gnu", "licensed under the GNU General Public License"),
    LicenseTemplate(
        "lgpl", "gnu", "licensed under the GNU Lesser General Public License"
    ),
    LicenseTemplate(
        "agpl", "gnu", "licensed under the GNU Affero General Public License"
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "cc", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "cc", "CC BY-SA 4.0"),
    LicenseTemplate("cc-by-nd", "cc", "CC BY-ND 4.0"),
    LicenseTemplate("cc-by-nc", "cc", "CC BY-NC 4.0"),
    LicenseTemplate("cc-by-nc-sa", "cc", "CC BY-NC-SA 4.0"),
    LicenseTemplate("cc-by-nc-nd", "cc", "CC BY-NC-ND 4.0"),
    LicenseTemplate("cc-by", "cc", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike 4.0"),
    LicenseTemplate("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives 4.0"),
    LicenseTemplate("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial 4.0"),
    LicenseTemplate(
        "cc-by-nc-sa", "cc", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"
    ),
    LicenseTemplate(
        "cc-by-nc-nd",
        "cc",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
