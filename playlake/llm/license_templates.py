"""License notice templates used for license detection."""

# (license, text) pairs. The text is a standard notice or an excerpt from the license. SPDX identifiers are used
# where the text identifies a specific license.
TEMPLATES = (
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "under CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
    ),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("LGPL", "GNU Lesser General Public License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "under the MIT License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Proprietary", "All rights reserved"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
