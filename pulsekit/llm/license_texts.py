"""Licence notices and grants that the licence scan looks for.

Each entry is a label and the text; labels may have several texts.  The words
of a text are what matters, not its punctuation or line breaks.
"""

# Phrases that mark a licence wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licences that differ in a few words: label, name and version.
GNU = [("gpl-2.0", "General", "2"), ("gpl-3.0", "General", "3"), ("lgpl-2.1", "Lesser General", "2.1"),
       ("lgpl-3.0", "Lesser General", "3"), ("agpl-3.0", "Affero General", "3")]
CREATIVE_COMMONS = [("cc-by-nc", "NonCommercial"), ("cc-by-nd", "NoDerivatives"), ("cc-by-sa", "ShareAlike"),
                    ("cc-by-nc-sa", "NonCommercial-ShareAlike"), ("cc-by-nc-nd", "NonCommercial-NoDerivatives")]

TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""),
    *((label, f"This work is licensed under the GNU {name} Public License, version {version}.") for label, name, version in GNU),
    *(("gpl-notice" if label == "gpl-3.0" else f"{label}-notice",
       f"""This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version.""") for label, name, version in GNU),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((label, f"Licensed under {label.upper().replace('-', ' ', 1)} 4.0.") for label, _ in CREATIVE_COMMONS),
    *((label, f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License.")
      for label, name in CREATIVE_COMMONS),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
