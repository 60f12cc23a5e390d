"""Names and standard notices used to detect common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license label. Matching ignores case and punctuation."""

    label: str
    text: str
    # Minimum normalized Levenshtein similarity; 1 requires an exact word match.
    min_similarity: float = 1.0
    # Matches of base templates are also counted and reported separately.
    base: bool = False


BASE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", base=True),
    LicenseTemplate("apache", "Apache License", base=True),
    LicenseTemplate("cc-by", "CC BY", base=True),
    LicenseTemplate("mit", "MIT License", base=True),
)

OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# The opening sentence of each license's published notice.
_NOTICE_TEXTS = {
    "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
    "this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
    "or without fee is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including "
    "commercial applications, and to alter it and redistribute it freely",
}
NOTICES = tuple(
    LicenseTemplate(label, text, min_similarity=0.8)
    for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
