"""License notices to look for: short statements, reserved rights among them, and the standard texts of common licenses."""

LICENSES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 statement": "Licensed under the Apache License, Version 2.0.",
    "MIT statement": "Released under the MIT License.",
    "MPL-2.0 statement": "Licensed under the Mozilla Public License, Version 2.0.",
    "GPL-2.0 statement": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0 statement": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1 statement": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0 statement": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0 statement": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC-BY-4.0 short statement": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 short statement": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 statement": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 statement": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 statement": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0 long statement": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC0-1.0 statement": "This work is dedicated to the public domain under CC0 1.0 Universal.",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS.""",
    "BSD": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.""",
    "GPL": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details.""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.""",
}

# What a notice must say word for word: licenses of one family differ in these words alone.
NAMES = {
    "Apache-2.0 statement": "Apache License, Version 2.0",
    "MIT statement": "MIT License",
    "MPL-2.0 statement": "Mozilla Public License, Version 2.0",
    "GPL-2.0 statement": "GNU General Public License, version 2",
    "GPL-3.0 statement": "GNU General Public License, version 3",
    "LGPL-2.1 statement": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0 statement": "GNU Lesser General Public License, version 3",
    "AGPL-3.0 statement": "GNU Affero General Public License, version 3",
    "CC-BY-4.0 short statement": "CC BY 4.0",
    "CC-BY-SA-4.0 short statement": "CC BY-SA 4.0",
    "CC-BY-NC-4.0 statement": "CC BY-NC 4.0",
    "CC-BY-4.0 statement": "Attribution 4.0",
    "CC-BY-SA-4.0 statement": "Attribution-ShareAlike 4.0",
    "CC-BY-NC-4.0 long statement": "Attribution-NonCommercial 4.0",
    "CC0-1.0 statement": "CC0 1.0",
    "GPL": "GNU General Public License as published",
}
