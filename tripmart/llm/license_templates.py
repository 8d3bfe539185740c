"""Text templates for license detection: license names and the standard notices their publishers recommend."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template of at least two words. ``exact`` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


# Names of the four license families counted in every report.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
)

# Names of specific versions and other licenses. They can differ by a single word, so they also need exact matches.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", exact=True),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("gfdl", "GNU Free Documentation License", exact=True),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
    LicenseTemplate("epl", "Eclipse Public License", exact=True),
    LicenseTemplate("bsd", "BSD License", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
)

# Standard notices use fuzzy matching because they are often reflowed, shortened or edited to include a product name.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    LicenseTemplate(
        "apache-notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer",
    ),
    LicenseTemplate(
        "isc-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl-notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense-notice",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
