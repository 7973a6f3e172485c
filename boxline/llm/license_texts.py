"""Notices by which texts state their license, as their licenses or common usage word them."""

from __future__ import annotations

#: Names that "Licensed under ..." and the like put in, by license identifier.
NAMES: list[tuple[str, str]] = [
    ("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD"), ("Zlib", "zlib"), ("Unlicense", "Unlicense"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-4-Clause", "BSD 4-Clause"),
    ("BSD-2-Clause", "Simplified BSD"), ("BSD-3-Clause", "New BSD"), ("BSL-1.0", "Boost Software"),
]
#: Names of licenses with versions; each is followed by "License, Version" and one of these.
VERSIONED: list[tuple[str, str, tuple[str, ...]]] = [
    ("Apache", "Apache", ("1.1", "2.0")),
    ("GPL", "GNU General Public", ("1", "2", "3", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public", ("2.1", "3", "3.0")),
    ("LGPL", "GNU Library General Public", ("2", "2.0")),
    ("AGPL", "GNU Affero General Public", ("3", "3.0")),
    ("MPL", "Mozilla Public", ("1.1", "2.0")),
    ("EPL", "Eclipse Public", ("1.0", "2.0")),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
BSD_TWO = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. {Redistributions in binary form} must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    " {Neither the name of} the copyright holder nor the names of its contributors may be used to {endorse or promote} products "
    "derived from this software without specific prior written permission."
)
BSD_ADVERTISING = " 3. All {advertising materials mentioning features} or use of this software must display the following acknowledgement:"


def _named() -> list[tuple[str, str]]:
    found = [(key, f"{verb} under the {{{name}}} License.") for key, name in NAMES for verb in ("Licensed", "Released")]
    for key, name, versions in VERSIONED:
        for version in versions:
            own = f"{key}-{version if '.' in version else version + '.0'}"
            found.append((own, f"Licensed under the {{{name}}} License, Version {{{version}}}."))
    for key, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found.append((f"CC-{key}-{version}", f"Licensed under {{CC {key} {version}}}."))
            found.append((f"CC-{key}-{version}", f"licensed under a {{Creative Commons {name} {version}}} International License."))
    return found


def _gnu(key: str, name: str, version: str) -> tuple[str, str]:
    return key, (
        f"you can redistribute it and/or modify it under the terms of the {{{name}}} License as published by the Free Software "
        f"Foundation, either {{version {version}}} of the License, or (at your option) any later version."
    )


#: License identifier and notice; a license may have several.  Phrases in braces decide which license it is.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Licensed under the {MIT} License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}."),
    (
        "Apache-2.0",
        'Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the {GNU General Public} License, version {3}."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public} "
        "License as published by the Free Software Foundation, either {version 3} of the License, or (at your option) any "
        "later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("BSD", BSD_START),
    ("BSD-2-Clause", BSD_START + BSD_TWO),
    ("BSD-3-Clause", BSD_START + BSD_TWO + BSD_NAMES),
    ("BSD-4-Clause", BSD_START + BSD_TWO + BSD_ADVERTISING),
    _gnu("GPL-2.0", "GNU General Public", "2"),
    _gnu("LGPL-2.1", "GNU Lesser General Public", "2.1"),
    _gnu("LGPL-3.0", "GNU Lesser General Public", "3"),
    _gnu("AGPL-3.0", "GNU Affero General Public", "3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}."),
    *_named(),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
