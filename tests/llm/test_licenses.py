"""Licence notices as they stand in files; the texts around them are made up."""

from clickmart.llm.license_scan import find_licenses

GNU_HEADER = """# This {kind} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {name} Public License
# as published by the Free Software Foundation; either version {version}
# of the License, or (at your option) any later version."""
BSD = """Redistribution and use are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


def test_common_licences_and_reserved_rights(spark):
    texts = {
        "GPL-2.0-or-later": GNU_HEADER.replace("# ", "").format(kind="program", name="General", version=2),
        "LGPL-2.1-or-later": GNU_HEADER.replace("# ", "").format(kind="library", name="Lesser General", version=2.1),
        "AGPL-3.0-or-later": GNU_HEADER.format(kind="program", name="Affero General", version=3),
        "BSD-2-Clause": BSD,
        "ISC": "Copyright (c) 2020 A. Body. All rights reserved.\n\n" + ISC,
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-only\nint x;",
        "BSL-1.0": "Some code. Distributed under the Boost Software License, Version 1.0.",
        "All-rights-reserved": "A story.\nCopyright 2020 A. Body, all rights reserved.\nIt goes on",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == list(enumerate(texts))


def test_short_notices_and_names_inside_sentences(spark):
    """Holders put their own names into a BSD licence; the names here are made up."""
    clause = "3. {} may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [
        ("MIT", "Available under MIT."),
        ("ISC", "Distributed under ISC."),
        ("Zlib", "Released under Zlib"),
        ("BSD-3-Clause", f"{BSD}\n{clause.format('Neither the name of Example Inc. nor the names of its contributors')}"),
        ("BSD-3-Clause", f"{BSD}\n{clause.format('Neither the name of the River Institute nor the names of its\ncontributors')}"),
        ("BSD-3-Clause", f"{BSD}\n{clause.format('The name of the author').replace('may be', 'may not be')}"),
        ("BSD-2-Clause", f"{BSD}\nNeither the name of the town nor the names of its streets are known."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [(i, license) for i, (license, _) in enumerate(texts)]
