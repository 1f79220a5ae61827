"""Text templates for detecting common licences from their standard notices and opening clauses."""


def _build_gnu_templates(name: str, version: str, release_date: str) -> tuple[str, ...]:
    """Build the templates for a GNU licence. Variants differ only in name, version and release date."""
    return (
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"GNU {name} Public License Version {version}, {release_date}",
        f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        {name} Public License as published by the Free Software Foundation; either version {version} of the
        License, or (at your option) any later version.""",
    )


# Keyed by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
        not use this file except in compliance with the License.""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL-2.0": (
        "Eclipse Public License - v 2.0",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0""",
    ),
    "BSL-1.0": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
        distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to
        permit third-parties to whom the Software is furnished to do so, all subject to the following:""",
    ),
    "Artistic-1.0-Perl": (
        'The "Artistic License"',
        """The intent of this document is to state the conditions under which a Package may be copied, such that the
        Copyright Holder maintains some semblance of artistic control over the development of the package, while
        giving the users of the package the right to use and distribute the Package in a more-or-less customary
        fashion, plus the right to make reasonable modifications.""",
    ),
    "GPL-1.0": _build_gnu_templates("General", "1", "February 1989"),
    "GPL-2.0": _build_gnu_templates("General", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General", "3", "29 June 2007"),
    "LGPL-2.0": _build_gnu_templates("Library General", "2", "June 1991"),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _build_gnu_templates("Affero General", "3", "19 November 2007"),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-Proprietary": ("All rights reserved.",),
}

# Many open licences also include "All rights reserved", so this applies only when no other licence matches.
FALLBACK_LICENSE = "LicenseRef-Proprietary"
