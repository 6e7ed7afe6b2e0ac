"""Default phrases and templates for the licence scan."""

# Licence names mapped to labels. A phrase matches only when its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the [{}] Public "
    "License as published by the Free Software Foundation"
)

# Standard notices and opening sentences of public licences, mapped to labels. A template matches when most of its
# unigrams and bigrams occur close together, so it is also found when reworded, wrapped or commented out. Text in square
# brackets is required, because it distinguishes a notice from similar notices or from ordinary prose.
TEMPLATES = {
    _GNU_NOTICE.format("GNU Affero General"): "agpl",
    "[All rights reserved].": "all-rights-reserved",
    "Licensed under the [Apache] License, Version [2.0].": "apache-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
    'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.': "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "[CC BY-NC]": "cc-by-nc",
    "Creative Commons [Attribution-NonCommercial]": "cc-by-nc",
    "[CC BY-SA]": "cc-by-sa",
    "Creative Commons [Attribution-ShareAlike]": "cc-by-sa",
    "[CC0] 1.0 Universal Public Domain Dedication": "cc0",
    _GNU_NOTICE.format("GNU General"): "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    _GNU_NOTICE.format("GNU Lesser General"): "lgpl",
    _GNU_NOTICE.format("GNU Library General"): "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL was "
    "not distributed with this file": "mpl-2.0",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software": "unlicense",
}
