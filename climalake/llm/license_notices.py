"""Default license notice templates and license names used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """The standard text of a license notice and the key phrases required to rule out false positives."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]


# License names matched anywhere in a document, mapped to their license family.
FAMILY_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU licenses as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses as (code, full name of the conditions).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# The opening text of each license or its publisher's recommended notice, plus common short forms.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Notice("mit", "Released under the MIT License", ("MIT License",)),
    Notice("mit", "Licensed under the MIT License", ("MIT License",)),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    Notice("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
    Notice(
        "gpl",
        "Licensed under the GNU General Public License",
        ("GNU General Public License",),
    ),
    *(
        Notice(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
            f"Free Software Foundation, either version {version} of the License",
            (name, f"version {version} of"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Notice(f"cc-{code.lower()}-4.0", wording.format(phrase), (phrase,))
        for code, conditions in _CREATIVE_COMMONS_LICENSES
        for wording, phrase in (
            ("Licensed under {}", f"CC {code} 4.0"),
            (
                "licensed under a {} International License",
                f"Creative Commons {conditions} 4.0",
            ),
        )
    ),
)
