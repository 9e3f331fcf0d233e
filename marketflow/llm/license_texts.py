"""Default templates for license scanning: public license names, notices and headers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. ``base`` matches are kept even if a better match overlaps."""

    label: str
    text: str
    base: bool = False


def _gnu_header(name: str, version: str) -> str:
    return (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Creative Commons abbreviations mapped to their full names.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_NAMES = (
    "mit",
    "isc",
    "apache-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "bsd-2-clause",
    "bsd-3-clause",
)

TEMPLATES = (
    Template("mit", "MIT License", base=True),
    Template("apache", "Apache License", base=True),
    Template("gpl", "General Public License", base=True),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    *[Template(f"cc-{code}", f"CC {code}") for code in _CREATIVE_COMMONS_TERMS],
    *[
        Template(f"cc-{code}", f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS_TERMS.items()
    ],
    *[Template(name, f"SPDX-License-Identifier: {name}") for name in _SPDX_NAMES],
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("gpl-2.0", _gnu_header("General Public License", "2")),
    Template("gpl-3.0", _gnu_header("General Public License", "3")),
    Template("lgpl", _gnu_header("Lesser General Public License", "3")),
    Template("lgpl", _gnu_header("Lesser General Public License", "2.1")),
    Template("agpl", _gnu_header("Affero General Public License", "3")),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
