"""License notice templates, keyed by SPDX identifier.

Each license has the notice recommended by its steward, its short-form declarations, and its SPDX
tag. ``BSD`` and ``LGPL`` cover texts that name only the license family.
"""

ALL_RIGHTS_RESERVED = "All rights reserved."

# The opening paragraph and the remaining paragraphs of the GNU license notice.
GNU_GRANT = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the
    {title} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version."""
GNU_DISCLAIMER = """
    This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
    {title} for more details. You should have received a copy of the {title} along with this
    {work}."""

# The grant and clauses of the BSD licenses.
BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:"""
BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)

# The first two paragraphs of the MIT license.
MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction"""
MIT_CONDITIONS = """,
    including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions: The above copyright notice and this
    permission notice shall be included in all copies or substantial portions of the Software."""

APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

# The Creative Commons license elements and their six valid combinations.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_CODES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")


def _build_gnu_notices(variant: str, version: str) -> list[str]:
    title = f"GNU {variant} Public License"
    notices = (
        template.format(work=work, title=title, version=version)
        for template in (GNU_GRANT, GNU_GRANT + GNU_DISCLAIMER)
        for work in ("program", "library")
    )
    return [*notices, f"{title}, version {version}", f"{title} v{version}"]


def _build_bsd_notices(n_clauses: int) -> list[str]:
    """Return the BSD notice with numbered clauses and with unnumbered (bulleted) clauses."""
    numbered = (
        f"{number}. {clause}"
        for number, clause in enumerate(BSD_CLAUSES[:n_clauses], 1)
    )
    return [
        " ".join([BSD_GRANT, *clauses])
        for clauses in (numbered, BSD_CLAUSES[:n_clauses])
    ]


def _build_creative_commons_notices(code: str) -> list[str]:
    title = "-".join(CC_ELEMENTS[element] for element in code.split("-"))
    url = f"creativecommons.org/licenses/{code.lower()}/4.0"
    return [f"Creative Commons {title} 4.0 International", f"CC {code} 4.0", url]


LICENSE_GRANTS = {
    "AGPL-3.0": _build_gnu_notices("Affero General", "3"),
    "Apache-2.0": [
        APACHE_NOTICE,
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [BSD_GRANT],
    "BSD-2-Clause": _build_bsd_notices(2),
    "BSD-3-Clause": _build_bsd_notices(3),
    **{f"CC-{code}-4.0": _build_creative_commons_notices(code) for code in CC_CODES},
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "GPL-2.0": _build_gnu_notices("General", "2"),
    "GPL-3.0": _build_gnu_notices("General", "3"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.1": _build_gnu_notices("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_notices("Lesser General", "3"),
    "MIT": [MIT_GRANT, MIT_GRANT + MIT_CONDITIONS, "under the MIT License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# "All rights reserved." often precedes a license grant. Add a prefixed variant of each notice so
# that the phrase is matched as part of that license rather than as "Proprietary".
NOTICES = {
    name: [
        f"{prefix} {notice}"
        for notice in (*grants, f"SPDX-License-Identifier: {name}")
        for prefix in ("", ALL_RIGHTS_RESERVED)
    ]
    for name, grants in LICENSE_GRANTS.items()
} | {"Proprietary": [ALL_RIGHTS_RESERVED]}
