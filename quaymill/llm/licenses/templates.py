"""Text templates for common license notices."""

from typing import NamedTuple

from quaymill.llm.common.words import split_words


class Template(NamedTuple):
    """A notice for the license ``label``. ``text`` may match approximately, but ``deciding`` must match exactly."""

    label: str
    text: str
    deciding: str = ""

    def deciding_span(self) -> tuple[int, int]:
        """Return the start and exclusive end word offsets of ``deciding`` within ``text``."""
        text_words = split_words(self.text.encode())
        required_words = split_words(self.deciding.encode())
        for start in range(len(text_words) + 1):
            if text_words[start : start + len(required_words)] == required_words:
                return start, start + len(required_words)
        raise ValueError(
            f"The template of {self.label} does not hold {self.deciding!r}"
        )


def make_exact_template(label: str, text: str) -> Template:
    """Build a template for a short notice in which every word must match."""
    return Template(label, text, text)


# Short phrases that identify a license on an exact word sequence match, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU licenses by label: the name that precedes "Public License", and the version.
GNU_LICENSES = {
    "gpl-1": ("General", "1"),
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2": ("Library General", "2"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
GNU_LINE = "GNU {name} Public License, version {version}"
GNU_CLAUSE = "GNU {name} Public License as published by the Free Software Foundation, either version {version} of"
GNU_HEADER = f"you can redistribute it and/or modify it under the terms of the {GNU_CLAUSE} the License"

# Creative Commons licenses by label, with the full names of their conditions.
CREATIVE_COMMONS_LICENSES = {
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": "NoDerivatives",
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial-ShareAlike",
    "cc-by-nc-nd": "NonCommercial-NoDerivatives",
}

# SPDX license identifiers mapped to labels. An identifier may be followed by a suffix such as "-only".
SPDX_IDS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "boost-1",
    "CC0-1.0": "cc0",
    "GPL-1.0": "gpl-1",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.0": "lgpl-2",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
}

# Standard headers and grant clauses of public licenses, plus the one-line notices commonly used instead.
TEMPLATES = (
    make_exact_template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    make_exact_template("apache-2", "Apache License, Version 2"),
    Template(
        "apache-2",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        "LICENSE-2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "are permitted",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "any purpose",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, v. 2",
    ),
    Template(
        "boost-1",
        "Distributed under the Boost Software License, Version 1.0",
        "Boost Software License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "public domain",
    ),
    make_exact_template("cc0", "CC0 1.0 Universal"),
    make_exact_template("cc-by", "CC BY 4.0"),
    make_exact_template("cc-by", "Creative Commons Attribution 4.0"),
    make_exact_template("all-rights-reserved", "All rights reserved"),
    *[make_exact_template(label, label.upper()) for label in CREATIVE_COMMONS_LICENSES],
    *[
        make_exact_template(label, f"Creative Commons Attribution-{terms} 4.0")
        for label, terms in CREATIVE_COMMONS_LICENSES.items()
    ],
    *[
        make_exact_template(label, f"SPDX-License-Identifier: {name}")
        for name, label in SPDX_IDS.items()
    ],
    *[
        Template(
            label,
            text.format(name=name, version=version),
            required_text.format(name=name, version=version),
        )
        for label, (name, version) in GNU_LICENSES.items()
        for text, required_text in ((GNU_LINE, GNU_LINE), (GNU_HEADER, GNU_CLAUSE))
    ],
)
