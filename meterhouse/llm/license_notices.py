"""Reference phrases and notice templates for license detection."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    label: str
    text: str


# License names, matched as consecutive words anywhere in a text.
LICENSE_PHRASES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("gpl", "general public license"),
)

# Common one-line notices, plus a distinctive sentence from each license's standard notice.
LICENSE_TEMPLATES = (
    LicenseNotice("mit", "Released under the MIT License."),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    LicenseNotice("apache", "Licensed under the Apache License, Version 2.0."),
    LicenseNotice("apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice("gpl", "Licensed under the GNU General Public License."),
    LicenseNotice("gpl", "SPDX-License-Identifier: GPL"),
    LicenseNotice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    LicenseNotice("bsd", "SPDX-License-Identifier: BSD Clause"),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    LicenseNotice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseNotice("cc0", "CC0 1.0 Universal"),
    LicenseNotice("cc-by", "Licensed under CC BY."),
    LicenseNotice("cc-by", "Licensed under Creative Commons Attribution."),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA."),
    LicenseNotice(
        "cc-by-sa", "Licensed under Creative Commons Attribution-ShareAlike."
    ),
    LicenseNotice("cc-by-nd", "Licensed under CC BY-ND."),
    LicenseNotice(
        "cc-by-nd", "Licensed under Creative Commons Attribution-NoDerivatives."
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC."),
    LicenseNotice(
        "cc-by-nc", "Licensed under Creative Commons Attribution-NonCommercial."
    ),
    LicenseNotice("cc-by-nc-sa", "Licensed under CC BY-NC-SA."),
    LicenseNotice(
        "cc-by-nc-sa",
        "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike.",
    ),
    LicenseNotice("cc-by-nc-nd", "Licensed under CC BY-NC-ND."),
    LicenseNotice(
        "cc-by-nc-nd",
        "Licensed under Creative Commons Attribution-NonCommercial-NoDerivatives.",
    ),
    LicenseNotice("proprietary", "All rights reserved."),
)
