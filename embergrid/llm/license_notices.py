"""Notice templates used to train the licence classifier and confirm its predictions."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's common names, SPDX identifiers and excerpts from its licence texts."""

    names: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


# Phrases that precede the licence name in a notice.
NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "available under",
    "this work is licensed under",
    "distributed under the terms of",
)


def _make_creative_commons_family(code: str, terms: str) -> LicenseFamily:
    return LicenseFamily(
        names=(
            f"CC {code}",
            f"CC {code} 4.0",
            f"a Creative Commons {terms} 4.0 International License",
        ),
        tags=(f"CC-{code}-4.0",),
    )


def _make_gnu_family(code: str, title: str, *versions: str) -> LicenseFamily:
    name = f"the GNU {title} License"
    return LicenseFamily(
        names=(
            name,
            f"the {code}",
            *(f"{name}, version {version}" for version in versions),
            f"{code}v3",
        ),
        tags=tuple(f"{code}-{float(version)}-or-later" for version in versions),
        sentences=(
            f"you can redistribute it and/or modify it under the terms of {name}",
        ),
    )


FAMILIES = {
    "AGPL": _make_gnu_family("AGPL", "Affero General Public", "3"),
    "Apache": LicenseFamily(
        names=("the Apache License", "the Apache License, Version 2.0", "Apache 2.0"),
        tags=("Apache-2.0",),
        sentences=(
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        names=(
            "the BSD License",
            "the BSD 2-Clause License",
            "the 3-Clause BSD License",
        ),
        tags=("BSD-2-Clause", "BSD-3-Clause"),
        sentences=(
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "CC-BY": _make_creative_commons_family("BY", "Attribution"),
    "CC-BY-NC": _make_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _make_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA": _make_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND": _make_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _make_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "GPL": _make_gnu_family("GPL", "General Public", "2", "3"),
    "LGPL": _make_gnu_family("LGPL", "Lesser General Public", "2.1", "3"),
    "MIT": LicenseFamily(
        names=("the MIT License", "an MIT-style license"),
        tags=("MIT",),
        sentences=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ),
    ),
    "MPL": LicenseFamily(
        names=(
            "the Mozilla Public License",
            "the Mozilla Public License, version 2.0",
            "the MPL",
        ),
        tags=("MPL-2.0",),
        sentences=(
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "proprietary": LicenseFamily(
        sentences=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
            "Tous droits réservés",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
    "public-domain": LicenseFamily(
        names=("CC0", "CC0 1.0 Universal", "the Unlicense"),
        tags=("CC0-1.0", "Unlicense"),
        sentences=(
            "This is free and unencumbered software released into the public domain",
            "This work has been dedicated to the public domain",
        ),
    ),
}

# Negative examples: licences outside the known families, and non-notices that share their vocabulary.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the Artistic License",
    "the Open Database License",
    "the GNU Free Documentation License",
    "a separate commercial license",
    "the same license",
    "state law",
)
HARD_NEGATIVES = (
    "all seats are reserved",
    "a driving license is required",
    "she studied at MIT",
    "the Apache web server has a new version",
    "the park is open to the general public",
    "human rights apply to all",
    "the prisoner was released under supervision",
    "a creative use of the commons",
    "this work is available to the public",
    "the software is free of charge",
    "Mozilla released version 3 of its browser",
    "the domain was written to the source file",
)


def notices(family: LicenseFamily) -> list[str]:
    """Return the notice templates for a licence family."""
    return [
        *(f"{prefix} {name}" for name in family.names for prefix in NOTICE_PREFIXES),
        *(f"SPDX-License-Identifier: {tag}" for tag in family.tags),
        *family.sentences,
    ]


def build_negative_examples() -> list[str]:
    """Return texts that resemble the notice templates but belong to no known family."""
    return notices(
        LicenseFamily(
            names=OTHER_LICENSE_NAMES,
            tags=("Zlib", "EPL-2.0"),
            sentences=HARD_NEGATIVES,
        )
    )
