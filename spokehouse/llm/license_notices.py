"""License notice templates and synthetic training data generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator

UNKNOWN, NONE = "unknown", "none"

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License",
        "Apache-2.0",
    ),
    "BSD": (
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD License",
        "BSD-3-Clause",
    ),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-3.0", "LGPL-2.1"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "CC0", "Unlicense"),
    "proprietary": (),
}

# Notice templates, each formatted with a license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Text is available under {}.",
    "This work is licensed under {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "This Source Code Form is subject to the terms of {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Clauses from license texts and notices that identify a family without naming it.
LICENSE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": ("You may not use this file except in compliance with the License.",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Placeholder for any out-of-vocabulary word.
PLACEHOLDER_WORD = "zzz"

# Names and notices of licenses outside the known families.
UNKNOWN_LICENSE_NAMES = (
    f"{PLACEHOLDER_WORD} License",
    f"{PLACEHOLDER_WORD} Public License, version 3",
    f"{PLACEHOLDER_WORD} Software License, Version 2.0",
    f"{PLACEHOLDER_WORD} {PLACEHOLDER_WORD} License 4.0",
    f"{PLACEHOLDER_WORD}-1.0",
    "GNU Free Documentation License",
    "Creative Commons License",
)
UNKNOWN_LICENSE_NOTICES = (
    "See the LICENSE file for the terms of use.",
    "Use of this software is subject to a commercial license agreement.",
)

# Ordinary sentences that share vocabulary with license notices.
HARD_NEGATIVES = (
    "They studied at MIT and work under a professor.",
    "The Apache server, version 2.0, was released in April.",
    "You need a license to drive, and a licensed guide.",
    "The general public may use the park free of charge.",
    "All seats are reserved, and all people have rights.",
    "The film was released under another title.",
    "Send the file by mail and cc the creative team.",
    "Version 3.0 of the GNU compiler is available.",
)


def templates(family: str) -> list[str]:
    """Return all standard notices and clauses for a license family."""
    notices = [
        template.format(name)
        for template in NOTICE_TEMPLATES
        for name in LICENSE_NAMES[family]
    ]
    return [*notices, *LICENSE_CLAUSES.get(family, ())]


def generate_training_paragraphs(
    per_class: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) pairs: noisy notices with filler words, and negative examples."""
    rng = random.Random(seed)
    notices_by_label = {
        family: templates(family) + 3 * [*LICENSE_CLAUSES.get(family, ())]
        for family in LICENSE_NAMES
    }
    notices_by_label[UNKNOWN] = [
        template.format(name)
        for template in NOTICE_TEMPLATES
        for name in UNKNOWN_LICENSE_NAMES
    ]
    notices_by_label[UNKNOWN] += 3 * UNKNOWN_LICENSE_NOTICES
    sentences = [
        *HARD_NEGATIVES,
        *(clause for clauses in LICENSE_CLAUSES.values() for clause in clauses),
    ]
    filler_words = " ".join(
        [
            *sentences,
            *NOTICE_TEMPLATES,
            *UNKNOWN_LICENSE_NAMES,
            *UNKNOWN_LICENSE_NOTICES,
        ]
    ).split()
    filler_words += [PLACEHOLDER_WORD] * (2 * len(filler_words))

    def sample_filler(max_words: int) -> list[str]:
        return rng.choices(filler_words, k=rng.choice([0, rng.randint(0, max_words)]))

    for _ in range(per_class):
        for label, notices in notices_by_label.items():
            words = rng.choice(notices).split()
            if len(words) > 8 and rng.random() < 0.3:
                words[rng.randrange(len(words) // 2)] = PLACEHOLDER_WORD
            yield " ".join([*sample_filler(20), *words, *sample_filler(20)]), label
        yield " ".join(
            [*sample_filler(20), rng.choice(HARD_NEGATIVES), *sample_filler(20)]
        ), NONE
        for max_words in (10, 60, 400):
            yield " ".join([PLACEHOLDER_WORD, *sample_filler(max_words)]), NONE
