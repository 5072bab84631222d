"""Text templates for licence detection. Braces mark key phrases, which must match word for word."""

# Phrases that are labelled wherever they occur.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

GNU_LICENSES = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}
CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Short notices and the opening words of each licence text, labelled with the lower-case SPDX identifier.
NOTICES = [
    ("mit", "{MIT License}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    ("apache-2.0", "{Apache License}, Version {2.0}"),
    ("apache-2.0", "{Apache 2.0} License"),
    ("apache-2.0", "{Apache License 2.0}"),
    ("bsd-2-clause", "{BSD 2-Clause}"),
    ("bsd-3-clause", "{BSD 3-Clause}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to {endorse or promote products} derived from this software "
        "without specific {prior written permission}",
    ),
    ("isc", "{ISC License}"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is "
        "{hereby granted}",
    ),
    ("mpl-2.0", "{Mozilla Public License}, v. {2.0}"),
    ("mpl-2.0", "{Mozilla Public License} Version {2.0}"),
    ("epl-2.0", "{Eclipse Public License} v. {2.0}"),
    ("bsl-1.0", "{Boost Software License}, Version {1.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    ("cc0-1.0", "{CC0 1.0}"),
]
for label, (name, version) in GNU_LICENSES.items():
    NOTICES += [
        (label, f"{{GNU {name} Public License}}, {{version {version}}}"),
        (label, f"{{GNU {name} Public License v{version}}}"),
        (
            label,
            f"under the terms of the {{GNU {name} Public License}} as published by the Free Software Foundation, "
            f"either {{version {version}}} of the License",
        ),
    ]
for code, terms in CREATIVE_COMMONS_TERMS.items():
    for version in ("2.0", "3.0", "4.0"):
        label = f"cc-{code}-{version}"
        NOTICES += [
            (label, f"{{CC {code} {version}}}"),
            (label, f"{{Creative Commons {terms} {version}}}"),
        ]

TEMPLATES = (
    *NOTICES,
    *((label, f"{{SPDX-License-Identifier: {label}}}") for label in dict(NOTICES)),
)
