"""Licence notice templates used by the licence scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

# Matches a run of digits, letters and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """The standard wording of a notice. Braces mark the key phrases, which must match word for word."""

    label: str
    wording: str

    @cached_property
    def words(self) -> list[str]:
        """All words of the notice."""
        return _split_words(self.wording)

    @cached_property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The ``(word offset, words)`` of each key phrase. Without braces, the whole notice is one key phrase."""
        matches = re.finditer(r"\{([^}]*)\}", self.wording)
        return [
            (len(_split_words(self.wording[: match.start()])), _split_words(match[1]))
            for match in matches
        ] or [(0, self.words)]


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Short phrases for which every occurrence is counted.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The notices recommended by the licences themselves, plus their common short forms.
NOTICES = (
    Template("agpl", "under the terms of the GNU {Affero General Public License}"),
    Template(
        "apache-2.0",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    Template("cc-by-nc", "licensed under {CC BY-NC} 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a {Creative Commons} {Attribution-NonCommercial} 4.0 International License",
    ),
    Template("cc-by-nd", "licensed under {CC BY-ND} 4.0"),
    Template("cc-by-sa", "licensed under {CC BY-SA} 4.0"),
    Template(
        "cc-by-sa",
        "licensed under a {Creative Commons} {Attribution-ShareAlike} 4.0 International License",
    ),
    Template("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template("gpl-2.0", "licensed under the {GNU General Public License, version 2}"),
    Template(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation; "
        "either {version 2} of the License",
    ),
    Template("gpl-3.0", "licensed under the {GNU General Public License, version 3}"),
    Template(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation, "
        "either {version 3} of the License",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or {distribute this software for any purpose} with or without fee "
        "is hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU {Lesser General Public License}"),
    Template("mit", "released under the {MIT License}"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy of this software} and "
        "associated documentation files",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
