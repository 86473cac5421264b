"""Text templates for common licenses and license notices.

`[...]` marks an optional section and can be nested. `<<name:n>>` is a placeholder that matches up
to n arbitrary words. All other words are mandatory. Matching ignores case, punctuation and line
breaks.
"""

# Short phrases that identify a license regardless of context.
BASE_PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_COPYRIGHT = "[Copyright <<year and holder:16>>] [All rights reserved.]"

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <<bullet:1>> Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    <<bullet:1>> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""

_BSD_ENDORSEMENT = """
    <<bullet:1>> Neither the name of <<holder:12>> nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_BSD_DISCLAIMER = """
    This software is provided by <<holder:14>> "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed.
"""


def _build_gnu_notice(license_name: str, version: str) -> str:
    return f"""
        [This program] is free software: you can redistribute it and/or modify it under the terms
        of the GNU {license_name} as published by the Free Software Foundation, [either] version
        {version} [of the License] [or (at your option) any later version].
    """


LICENSE_TEMPLATES = (
    (
        "mit",
        f"""
        [[The] MIT License] {_COPYRIGHT} Permission is hereby granted, free of charge, to any
        person obtaining a copy of <<work:10>> to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the Software. [The Software is provided "as is", without warranty
        of any kind, express or implied]
        """,
    ),
    ("bsd-2-clause", f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    (
        "isc",
        f"""
        [ISC License] {_COPYRIGHT} Permission to use, copy, modify, and [/or] distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.
        """,
    ),
    (
        "apache-2",
        f"""
        {_COPYRIGHT} Licensed under the Apache License, Version 2.0 [(the "License"); you may not
        use <<work:4>> except in compliance with the License. [You may obtain a copy of the
        License]]
        """,
    ),
    ("gpl-2", _build_gnu_notice("General Public License", "2")),
    ("gpl-3", _build_gnu_notice("General Public License", "3")),
    ("lgpl-2.1", _build_gnu_notice("Lesser General Public License", "2.1")),
    ("lgpl-3", _build_gnu_notice("Lesser General Public License", "3")),
    ("agpl-3", _build_gnu_notice("Affero General Public License", "3")),
    (
        "gpl-2",
        "[licensed] under [the terms of] the GNU General Public License [(GPL)], version 2",
    ),
    (
        "gpl-3",
        "[licensed] under [the terms of] the GNU General Public License [(GPL)], version 3",
    ),
    (
        "mpl-2",
        """
        [This Source Code Form is] subject to the terms of the Mozilla Public License,
        <<version:1>> 2.0
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc-by",
        "under <<article:1>> Creative Commons Attribution 4.0 [International] [License]",
    ),
    (
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike <<version:2>> [International] [Unported] License",
    ),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial <<variant:3>> [International] License",
    ),
    ("cc0", "[Creative Commons] CC0 1.0 Universal [Public Domain Dedication]"),
    ("all-rights-reserved", "[Copyright <<year and holder:16>>] All rights reserved."),
)
