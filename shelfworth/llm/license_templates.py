"""License family names, notice templates and hard negatives for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """License ``names`` to substitute into ``NOTICE_TEMPLATES``, plus standalone ``passages``."""

    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _build_gnu_family(
    title: str, acronym: str, versions: tuple[str, ...]
) -> LicenseFamily:
    long_names = [f"{title}, version {version}" for version in versions]
    short_names = [
        name for v in versions for name in (f"{acronym}v{v}", f"{acronym}-{float(v)}")
    ]
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation"
    )
    return LicenseFamily(
        (title, f"GNU {acronym}", *long_names, *short_names), (header,)
    )


def _build_creative_commons_family(code: str, title: str) -> LicenseFamily:
    short_name = f"CC {code}"
    long_name = f"Creative Commons {title}"
    versioned_names = f"{short_name} 4.0", f"{short_name} 3.0"
    return LicenseFamily(
        (
            short_name,
            *versioned_names,
            long_name,
            f"{long_name} 4.0 International License",
        )
    )


# Common license names and short excerpts from their standard texts.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "Expat License", "License: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software",
            "SPDX-License-Identifier: MIT",
            "Licensed under MIT",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0")
    ),
    "GPL": _build_gnu_family("GNU General Public License", "GPL", ("2", "3")),
    "LGPL": _build_gnu_family(
        "GNU Lesser General Public License", "LGPL", ("2.1", "3")
    ),
    "AGPL": _build_gnu_family("GNU Affero General Public License", "AGPL", ("3",)),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
            "released into the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        passages=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced",
        ),
    ),
}

# Common license notices, each with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "This work is licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}; see the accompanying file for details.",
    "Text is available under a {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "Copyright (c) 2020 The Authors. All rights reserved. Licensed under the {}.",
)

# Sentences that share vocabulary with license notices but grant none of the licenses above.
HARD_NEGATIVES = (
    "You need a license to drive a truck on public roads.",
    "The museum is open to the general public, free of charge.",
    "They studied at MIT and later worked on the Apache web server.",
    "All seats are reserved, and human rights apply to all.",
    "The new version 2.0 was released under a different name.",
    "The bar is licensed under the laws of the state.",
    "This work is licensed under a separate agreement with the publisher.",
    "Please cc me by Friday on the creative brief for version 4.0.",
    "The software is distributed in source and binary forms for BSD and GNU systems.",
    "The public may register a domain under these terms and conditions.",
    "Mozilla published version 3 of the documentation files.",
    "Attribution of this copy to any person is not permitted.",
    "SPDX-License-Identifier: NOASSERTION",
    "Licensed under the terms of the license.",
)
