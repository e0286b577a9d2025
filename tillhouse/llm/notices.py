"""Templates for the standard notices that declare a file's licence."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice template. Square brackets mark the key phrases required for a match."""

    label: str
    wording: str


# Common licence families, matched by name only.
LICENCE_NAME_NOTICES = (
    Notice("gpl", "licensed under the [GNU General Public License]"),
    Notice("apache", "licensed under the [Apache License]"),
    Notice("cc-by", "licensed under [CC BY]"),
    Notice("mit", "released under the [MIT License]"),
)

# Specific versions, variants and additional licences, matched by their published notice text.
LICENCE_TEXT_NOTICES = (
    Notice("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    Notice("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    Notice(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Notice(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Notice("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Notice("agpl", "under the terms of the [GNU Affero General Public License]"),
    Notice("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Notice("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this "
        "software and associated documentation files",
    ),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Notice("mpl", "subject to the terms of the [Mozilla Public License]"),
    Notice("epl", "made available under the terms of the [Eclipse Public License]"),
    Notice("boost", "Distributed under the [Boost Software License]"),
    Notice(
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    Notice("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    Notice("cc-by-nc", "licensed under [CC BY-NC] 4.0"),
    Notice("cc-by-nd", "licensed under [CC BY-ND] 4.0"),
    Notice("cc-by-nc-sa", "licensed under [CC BY-NC-SA] 4.0"),
    Notice("cc-by-nc-nd", "licensed under [CC BY-NC-ND] 4.0"),
    Notice("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    Notice("cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"),
    Notice("cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]"),
    Notice("cc0", "marked with [CC0 1.0] Universal"),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    Notice("all-rights-reserved", "[All rights reserved]"),
)

NOTICES = LICENCE_NAME_NOTICES + LICENCE_TEXT_NOTICES
