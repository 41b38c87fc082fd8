"""Standard declaration texts for common licenses, labeled by SPDX identifier."""

# Identifier for texts that reserve all rights and grant none.
PROPRIETARY_LICENSE_ID = "LicenseRef-Proprietary"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version."
)
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
}

# License notices and opening paragraphs, as published by the license stewards.
_LICENSE_NOTICES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_NOTICE),
    (
        "BSD-3-Clause",
        _BSD_NOTICE
        + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY_LICENSE_ID, "All rights reserved."),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, (name, version) in _GNU_NAMES.items()
    ),
]

# License names as they appear in titles and one-sentence declarations.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the GNU {name}, version {version}")
        for spdx, (name, version) in _GNU_NAMES.items()
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS_NAMES),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS_NAMES.items()
    ),
]
_SENTENCE_FORMATS = (
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_LICENSE_NOTICES,
    *(
        (spdx, sentence.format(name))
        for spdx, name in _LICENSE_NAMES
        for sentence in _SENTENCE_FORMATS
    ),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict.fromkeys(spdx for spdx, _ in _LICENSE_NAMES)
    ),
)
