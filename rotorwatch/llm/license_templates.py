"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A license's SPDX identifier (`name`), category (`terms`) and templates (`wordings`)."""

    name: str
    terms: str
    wordings: tuple[str, ...]


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


def _build_gnu_license(spdx_id: str, title: str, version: str) -> License:
    return License(
        spdx_id,
        "copyleft",
        (
            f"{title}, version {version}",
            f"{title} v{version}",
            f"SPDX-License-Identifier: {spdx_id}",
            f"{title} as published by the Free Software Foundation, either version {version} of",
        ),
    )


def _build_cc_licenses(code: str, title: str, category: str) -> list[License]:
    return [
        License(
            f"CC-{code}-{version}",
            category,
            (
                f"CC {code} {version}",
                f"Commons {title} {version}",
                f"licenses/{code}/{version}",
            ),
        )
        for version in ("3.0", "4.0")
    ]


# Templates are short notices and distinctive sentences from the published license texts.
LICENSES = (
    License(
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "The MIT License (MIT)",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "SPDX-License-Identifier: Apache-2.0",
            "apache.org/licenses/LICENSE-2.0",
        ),
    ),
    License(
        "BSD-2-Clause",
        "permissive",
        (
            "BSD 2-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        (
            "BSD 3-Clause",
            "nor the names of its contributors may be used to endorse or promote products derived "
            "from this software without specific prior written permission",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            "under the ISC License",
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies",
        ),
    ),
    License(
        "MPL-2.0",
        "copyleft",
        (
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License Version 2.0",
            "SPDX-License-Identifier: MPL-2.0",
        ),
    ),
    _build_gnu_license("GPL-2.0", "GNU General Public License", "2"),
    _build_gnu_license("GPL-3.0", "GNU General Public License", "3"),
    _build_gnu_license("LGPL-2.1", "Lesser General Public License", "2.1"),
    _build_gnu_license("LGPL-3.0", "Lesser General Public License", "3"),
    _build_gnu_license("AGPL-3.0", "Affero General Public License", "3"),
    *_build_cc_licenses("BY", "Attribution", "permissive"),
    *_build_cc_licenses("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_licenses("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_build_cc_licenses("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_build_cc_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_cc_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    License("CC0-1.0", "public_domain", ("CC0 1.0", "publicdomain/zero/1.0")),
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain",),
    ),
    License("LicenseRef-All-Rights-Reserved", "reserved", ("All rights reserved",)),
)
