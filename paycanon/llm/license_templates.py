"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A phrase or notice that indicates a license.

    Attributes:
        min_similarity: Minimum similarity for a document span to match. 1 requires the exact word sequence.
        confidence: Score of an exact match. Lower for a license name alone, which may be just a mention.
    """

    label: str
    text: str
    min_similarity: float = 0.7
    confidence: float = 1.0


def _name_template(label: str, text: str) -> Template:
    return Template(label, text, min_similarity=1.0, confidence=0.6)


def _statement_template(label: str, text: str) -> Template:
    return Template(label, text, min_similarity=1.0, confidence=0.9)


CORE_NAME_TEMPLATES = (
    _name_template("mit", "MIT License"),
    _name_template("apache", "Apache License"),
    _name_template("gpl", "General Public License"),
)

# License names, one-line statements, and the opening text of the standard license notices.
TEMPLATES = (
    *CORE_NAME_TEMPLATES,
    _name_template("lgpl", "Lesser General Public License"),
    _name_template("agpl", "Affero General Public License"),
    _name_template("mpl", "Mozilla Public License"),
    _name_template("bsd", "BSD License"),
    _name_template("cc-by", "CC BY 4.0"),
    _name_template("cc-by-sa", "CC BY-SA"),
    _name_template("cc-by-nc", "CC BY-NC"),
    _name_template("cc-by-nd", "CC BY-ND"),
    _name_template("cc0", "CC0 1.0"),
    _name_template("proprietary", "All rights reserved"),
    _statement_template("mit", "under the MIT License"),
    _statement_template("apache", "under the Apache License, Version 2.0"),
    _statement_template("gpl", "under the GNU General Public License"),
    _statement_template("cc-by", "Creative Commons Attribution 4.0 International"),
    _statement_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    _statement_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    *(
        _statement_template(label, f"SPDX-License-Identifier: {label}")
        for label in (
            "mit",
            "apache",
            "gpl",
            "lgpl",
            "agpl",
            "mpl",
            "bsd",
            "isc",
            "unlicense",
        )
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)
