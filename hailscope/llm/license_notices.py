"""Default license notices, used when a license scan is not given custom templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailscope.llm import license_texts
from hailscope.runtime import literal_rows

# Identifying phrases from common license notices, keyed by SPDX identifier.
_NOTICES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission"
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

# Full texts let a license match even when its identifying phrases have been edited.
_FULL_TEXTS = {
    "BSD-2-Clause": license_texts.BSD_2_CLAUSE,
    "BSD-3-Clause": license_texts.BSD_3_CLAUSE,
    "ISC": license_texts.ISC,
    "MIT": license_texts.MIT,
    "Unlicense": license_texts.UNLICENSE,
}

# The GNU licenses and their versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}

# The Creative Commons licenses, and the terms that their codes stand for.
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def build_license_templates(spark: SparkSession) -> DataFrame:
    """Return ``license, text`` templates for widely used software and content licenses."""
    rows = [
        (license_id, text) for license_id, texts in _NOTICES.items() for text in texts
    ]
    rows += _FULL_TEXTS.items()
    for code, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{code}-{float(version)}"
            publisher = f"as published by the Free Software Foundation, either version {version}"
            rows += [
                (license_id, f"{title}, version {version}"),
                (license_id, f"{title} {publisher} of the"),
            ]
    for code in _CREATIVE_COMMONS:
        title = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        variants = (f"CC {code} 4.0", f"Creative Commons {title} 4.0")
        rows += [(f"CC-{code}-4.0", variant) for variant in variants]
    spdx_ids = sorted(
        {
            license_id
            for license_id, _ in rows
            if not license_id.startswith("LicenseRef")
        }
    )
    rows += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in spdx_ids
    ]
    return literal_rows(spark, rows, "license string, text string")
