"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Licence text to match and the `label` to assign. A `verbatim` template requires an exact phrase match.

    `stock` marks a boilerplate clause, such as a warranty disclaimer, that is worded similarly across licences.
    When several boilerplate clauses match the same passage, only the best match contributes its label.
    """

    label: str
    text: str
    verbatim: bool = False
    stock: bool = False


# The names of the three most common licences.
COMMON_NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

# Other licence names, short identifiers and rights-reserved statements.
OTHER_NAMES = (
    Template("lgpl", "Lesser General Public License", verbatim=True),
    Template("agpl", "Affero General Public License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("epl", "Eclipse Public License", verbatim=True),
    Template("bsd", "BSD License", verbatim=True),
    Template("isc", "ISC License", verbatim=True),
    Template("cc0", "CC0 1.0", verbatim=True),
    Template("cc-by", "CC BY 4.0", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "Attribution-ShareAlike", verbatim=True),
    Template("cc-by-nc", "Attribution-NonCommercial", verbatim=True),
    Template("mit", "SPDX-License-Identifier: MIT", verbatim=True),
    Template("apache", "SPDX-License-Identifier: Apache", verbatim=True),
    Template("gpl", "SPDX-License-Identifier: GPL", verbatim=True),
    Template("bsd", "SPDX-License-Identifier: BSD", verbatim=True),
    Template("reserved", "All rights reserved", verbatim=True),
)

# Opening sentences of the standard notices. These match even if reworded or if the licence is not named.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice "
        "appear in all copies",
        stock=True,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "cc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
)

# The rest of each notice, split into clauses that may be quoted separately.
NOTICE_CONTINUATIONS = (
    Template(
        "mit",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions",
    ),
    Template(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        stock=True,
    ),
    Template(
        "mit",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT",
        stock=True,
    ),
    Template(
        "mit",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
        stock=True,
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied",
    ),
    Template(
        "apache",
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    Template(
        "gpl",
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version",
    ),
    Template(
        "gpl",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    ),
    Template(
        "gpl",
        "You should have received a copy of the GNU General Public License along with this program. If not, "
        "see",
    ),
    Template(
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer",
    ),
    Template(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
        "and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution",
    ),
    Template(
        "bsd",
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by",
    ),
    Template(
        "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ),
    Template(
        "bsd",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
        "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
        "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
        stock=True,
    ),
    Template(
        "bsd",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT "
        "OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
        "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE",
        stock=True,
    ),
    Template(
        "isc",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
        "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS",
        stock=True,
    ),
    Template(
        "isc",
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES "
        "OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
        "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE",
        stock=True,
    ),
    Template(
        "mpl",
        'This Source Code Form is "Incompatible With Secondary Licenses", as defined by the Mozilla Public '
        "License, v. 2.0",
    ),
    Template(
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the "
        "authors be held liable for any damages arising from the use of this software",
        stock=True,
    ),
    Template(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the "
        "original software. If you use this software in a product, an acknowledgment in the product "
        "documentation would be appreciated but is not required",
    ),
    Template(
        "zlib",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
        "original software",
    ),
    Template(
        "zlib", "This notice may not be removed or altered from any source distribution"
    ),
    Template(
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
        "means",
    ),
    Template(
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any "
        "and all copyright interest in the software to the public domain",
    ),
    Template(
        "unlicense",
        "We make this dedication for the benefit of the public at large and to the detriment of our heirs and "
        "successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all "
        "present and future rights to this software under copyright law",
    ),
    Template(
        "cc",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/",
    ),
    Template(
        "cc",
        "or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA",
    ),
)

# Maps a boilerplate clause's label to another licence that reuses the same text.
ADOPTED_CLAUSES = {"mit": "unlicense"}

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES + NOTICE_CONTINUATIONS
