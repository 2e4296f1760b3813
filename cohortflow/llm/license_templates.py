"""Training data for the licence scanner: public licence names, declarations, standard notices and hard negatives."""

# The family of notices that reserve rights instead of granting them.
PROPRIETARY = "proprietary"

# Names and aliases for each licence family.
NAMES = {
    "AGPL": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL",
        "AGPLv3",
        "AGPL-3.0-or-later",
    ],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "Artistic": ["Artistic License", "Artistic-2.0"],
    "Boost": ["Boost Software License", "BSL-1.0"],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
    "CC-BY": [
        "Creative Commons Attribution",
        "CC BY 2.0",
        "CC BY 2.5",
        "CC BY 3.0",
        "CC BY 4.0",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
    ],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "CDDL": ["Common Development and Distribution License", "CDDL-1.0"],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License", "GNU FDL", "GFDL"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0-only",
        "GPL-3.0",
    ],
    "ISC": ["ISC License"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
        "LGPLv3",
    ],
    "MIT": ["MIT License", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "PSF": ["Python Software Foundation License", "PSF-2.0"],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
    "Zlib": ["zlib License"],
}

# Ambiguous names (also common words or other entities), and the phrases that identify them as licences.
SHORT_NAMES = {
    "Apache": "Apache",
    "BSD": "BSD",
    "CC-BY": "CC BY",
    "ISC": "ISC",
    "MIT": "MIT",
    "Zlib": "zlib",
}
NAMING_PHRASES = [
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}",
    "Released under the {}",
    "{} license",
    "{}-licensed",
]

# Dual-licence declarations. Here the conjunction is enough context to disambiguate a short name.
MULTI_LICENSE_TEMPLATES = [
    "SPDX-License-Identifier: {} OR {}",
    "License: {} and {}",
    "Dual licensed under the {} or {} licenses.",
]
CONJUNCTION_TEMPLATES = ["or {}", "and {}", "the {} or", "the {} and"]

# Sentence templates that declare a work's licence.
DECLARATION_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {} 4.0 International License.",
    "Distributed under the terms of the {}, version 2 or any later version.",
    "Text is available under the {} 3.0; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "Copyright 2020 the authors. All rights reserved. Published under the {}.",
]

# Excerpts from each family's standard notice.
NOTICES = {
    "AGPL": [
        "You should have received a copy of the GNU Affero General Public License along with this program."
    ],
    "Apache": [
        "You may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "GFDL": [
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."
    ],
    "GPL": [
        "You should have received a copy of the GNU General Public License along with this program."
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "LGPL": [
        "You should have received a copy of the GNU Lesser General Public License along with this library."
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "Zlib": [
        "Altered source versions must be plainly marked as such, and must not be misrepresented"
    ],
}

# Sentences that share vocabulary with the notices but do not refer to a supported licence family.
HARD_NEGATIVES = [
    "The Apache web server was restarted.",
    "She studied at MIT and then moved abroad.",
    "Er kommt mit dem Zug, und alle Gäste warten.",
    "Tous les enfants ont des droits.",
    "Todos los asientos están reservados.",
    "He lost his driving license last year.",
    "The restaurant is licensed to sell wine.",
    "The garden is open to the general public.",
    "All seats are reserved.",
    "They campaigned for civil rights.",
    "The commons were a source of creative work.",
    "Please cc me, and reply by Friday.",
    "The gnu is a large antelope.",
    "Mozilla released a new version of the browser.",
    "The library is free of charge.",
    "The attribution of the painting is disputed.",
    "This domain is for sale.",
    "Read the documentation before you use this software.",
    "The team from Raleigh, NC, played in SA and ND.",
    "Permission to build was granted.",
    "The eclipse gave tourism a boost.",
    "The python is common in the south, and its distribution is wide.",
    "The foundation pays for artistic development.",
    "The stream is compressed with zlib.",
    "Copyright law differs between countries.",
    "Licensed under the Example Public License, version 2.",
    "See the LICENSE file for the terms.",
    "The dose was lowered to 5 cc by her doctor.",
    "The MIT press office released a statement.",
    "He applied to Yale and MIT, and will go to Brown or MIT.",
    "The router runs Linux or BSD, with nginx or Apache.",
    "The Navajo and Apache share a border.",
    "The ISC meets in spring.",
    "Version 2.0 was released under great pressure, and 3.0 and 4.0 followed.",
]

# Held-out sentences and their family labels, used to calibrate the classifier's probabilities.
CALIBRATION_EXAMPLES = {
    "Everything in this repository may be reused as the MIT license allows.": ["MIT"],
    "The plug-in is MIT licensed, like its predecessor.": ["MIT"],
    "You are welcome to fork it, as it carries the Apache 2.0 license.": ["Apache"],
    "Contributions are accepted on the terms of the Apache License.": ["Apache"],
    "This is GPL software, so changes must be shared.": ["GPL"],
    "Copying is allowed as laid down in the GNU General Public License, edition 2.": [
        "GPL"
    ],
    "The bindings fall under the LGPL, the tools under the MIT License.": [
        "LGPL",
        "MIT",
    ],
    "Running it as a service triggers the AGPL.": ["AGPL"],
    "Our code has the three-clause BSD license.": ["BSD"],
    "Choose either MPL-2.0 or GPL-2.0, as suits you.": ["GPL", "MPL"],
    "Map data: the surveyors (CC BY 4.0)": ["CC-BY"],
    "Open access article, reusable with a Creative Commons Attribution licence.": [
        "CC-BY"
    ],
    "Answers on this forum are CC BY-SA 3.0.": ["CC-BY-SA"],
    "Teachers may copy these sheets (CC BY-NC-SA).": ["CC-BY-NC"],
    "Republish our stories unchanged, CC BY-ND 4.0.": ["CC-BY-ND"],
    "The manual can be copied under the GFDL.": ["GFDL"],
    "I waive my rights to these icons via CC0.": ["public-domain"],
    "Copyright the publisher; all rights reserved worldwide.": [PROPRIETARY],
    "Texte et photos: tous droits réservés": [PROPRIETARY],
    "The IDE itself has the Eclipse Public License.": ["EPL"],
    "He got his pilot's license while teaching at MIT.": [],
    "Apache scouts served under the general.": [],
    "Komm mit, wir gehen alle zusammen.": [],
    "The bore grew to 600 cc by 1960.": [],
    "Members of the public need no license to attend.": [],
    "All parking is reserved for staff with access rights.": [],
    "The software is distributed on two discs.": [],
    "She was released under the terms of the treaty.": [],
    "A copy of the notice was sent to any person who asked.": [],
    "The poet took some artistic liberties with the source.": [],
    "Gnu herds cross the public road in general.": [],
    "Free documentation is available at the desk.": [],
}
