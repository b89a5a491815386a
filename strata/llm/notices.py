"""The standard wordings of common licenses, and the titles by which short notices name them."""

from __future__ import annotations

LATER = ("+", " or later", " or newer", " or any later version", " or (at your option) any later version")
#: Identifier, kind and version of the GNU licenses.
GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
       ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TITLES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("Apache-2.0", "Apache 2.0"), ("Apache-2.0", "Apache Software License, Version 2.0"), ("MIT", "MIT License"),
    ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"), ("LicenseRef-BSD", "BSD License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("Unlicense", "Unlicense"), ("CC0-1.0", "CC0 1.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License 1.0"),
]
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met")
BSD_CONDITIONS = (
    BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    # The opening alone does not tell how many clauses follow.
    ("LicenseRef-BSD", BSD),
    ("BSD-2-Clause", BSD_CONDITIONS + AS_IS),
    ("BSD-3-Clause", BSD_CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written "
                     "permission. " + AS_IS),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
]


def titles() -> list[tuple[str, str]]:
    """Every identifier with each title that a short notice may give it, the identifier itself included."""
    found = list(TITLES)
    for name, kind, number in GNU:
        title, version, short = f"GNU {kind}General Public License", f"version {number}", name.split("-")[0]
        found += [(f"LicenseRef-{short}", title), (f"LicenseRef-{short}", short), (f"LicenseRef-{short}", f"GNU {short}")]
        for license_, ends in ((f"{name}-only", ("",)), (f"{name}-or-later", LATER)):
            for end in ends:
                found += [(license_, f"{form}{end}") for form in (
                    f"{title}, {version}", f"{title} {number}", f"GNU {short} {version}", f"{short} {version}",
                    f"{short}v{number}", name, f"{version} of the {title}")]
    for code, title in CREATIVE_COMMONS.items():
        for number in ("2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{code}-{number}", form) for form in (
                f"CC {code} {number}", f"CC-{code} {number}", f"Creative Commons {title} {number}",
                f"Creative Commons {title} {number} International License")]
    names = {name for name, _ in found + HEADERS if not name.startswith("LicenseRef")}
    return found + [(name, name) for name in sorted(names)]


def headers() -> list[tuple[str, str]]:
    """Every identifier with its standard wordings of a sentence or more."""
    found = list(HEADERS)
    for name, kind, number in GNU:
        terms = ("is free software: you can redistribute it and/or modify it under the terms of the "
                 f"GNU {kind}General Public License")
        fsf, version = "as published by the Free Software Foundation", f"version {number}"
        found += [
            (f"{name}-only", f"{terms} {fsf}, {version} of the License"),
            (f"{name}-only", f"{terms} {version} {fsf}"),
            (f"{name}-or-later", f"{terms} {fsf}, either {version} of the License, or (at your option) any later version"),
        ]
    return found
