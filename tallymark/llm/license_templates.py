"""Published names and texts of common licences, keyed by SPDX identifier."""

# A notice that grants no rights. It is reported only if the file has no other licence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# The SPDX value for a licence that is present but was not recognised.
UNRECOGNISED = "NOASSERTION"

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_EDITIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Title, version and date of the GNU licences.
_GNU = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}

# The names used for each licence in one-line notices.
_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "Apache-1.1": [
        "the Apache License, Version 1.1",
        "the Apache Software License, Version 1.1",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License v2.0"],
    "EPL-1.0": ["the Eclipse Public License 1.0", "the Eclipse Public License v1.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
    **{
        spdx_id: [
            f"the {title}, version {version}",
            f"the {spdx_id.split('-')[0]}v{version}",
        ]
        for spdx_id, (title, version, _) in _GNU.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {name} {version} {edition} License",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
        for version, edition in _CREATIVE_COMMONS_EDITIONS.items()
    },
}

# Phrases that precede the licence name in one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Text is available under",
    "This is distributed under the terms of",
    "This project is licensed under",
    "This project is released under",
    "This work is licensed under",
    "This work is released under",
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {} as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

# Standard licence headers, titles and grant clauses.
_PASSAGES = [
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted.""",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "Apache-2.0",
        """The ASF licenses this file to you under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.""",
    ),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "CC0-1.0",
        """The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each
        and all, an "owner") of an original work of authorship and/or a database""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    (
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions:""",
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
]

# (SPDX identifier, template text) pairs; a licence can have several templates.
TEMPLATES = (
    *_PASSAGES,
    *(
        (spdx_id, "{} Version {}, {}".format(*metadata))
        for spdx_id, metadata in _GNU.items()
    ),
    *((spdx_id, _GNU_NOTICE.format(*metadata)) for spdx_id, metadata in _GNU.items()),
    *(
        (spdx_id, f"{tag}: {spdx_id}")
        for spdx_id in _NAMES
        for tag in ("SPDX-License-Identifier", "License")
    ),
    *(
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in _NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
