"""License detection templates: short phrases and standard license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern and the license it identifies.

    Attributes:
        min_score: Minimum fraction of template words that must match. A value of 1 requires a
            contiguous match; lower values allow word substitutions, insertions and deletions.
        base: Whether matches of this template count toward a scan's base metrics.
    """

    label: str
    text: str
    min_score: float = 1.0
    base: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
)

PHRASES = (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening words of each license's published grant or file notice.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        min_score=0.7,
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        min_score=0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        min_score=0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        min_score=0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        min_score=0.7,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        min_score=0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        min_score=0.8,
    ),
)

TEMPLATES = (*BASE_PHRASES, *PHRASES, *NOTICES)
