"""Names and standard notices of common public licences, used as templates by ``licenses.scan_licenses``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

NAME, NOTICE = "name", "notice"

# A long notice still matches if up to 20% of its words were changed.
MIN_NOTICE_SCORE = 0.8

# Names of the most common licence families.
FAMILY_NAMES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

# Short notices that must match word for word.
PHRASES = [
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "Apache License 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", "BSD 2-Clause"),
    ("bsd-3-clause", "BSD 3-Clause"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0-1.0", "CC0 1.0"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "Mozilla Public License"),
]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

# Permission grants and file headers that the licences ask users to reproduce.
PARAGRAPHS = {
    "agpl-3.0": _GNU_HEADER.format(
        name="GNU Affero General Public License", version="3"
    ),
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "gpl-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "gpl-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl-2.1": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "lgpl-3.0": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
        software must not be misrepresented; you must not claim that you wrote the original software.""",
}


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with columns ``label, kind, text, min_score``."""
    rows = [
        *((label, NAME, text, 1.0) for label, text in FAMILY_NAMES.items()),
        *((label, NOTICE, text, 1.0) for label, text in PHRASES),
        *(
            (label, NOTICE, text, MIN_NOTICE_SCORE)
            for label, text in PARAGRAPHS.items()
        ),
    ]
    template_array = array(*(struct(*map(lit, row)) for row in rows))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(template_array))
        .toDF("label", "kind", "text", "min_score")
    )
