"""Passages by which files name their licence.

Each entry holds a label, a passage of the licence or of its usual notice, and the
phrases without which the passage says something else. Long texts are listed by
paragraph, so that a file may hold some of them, reflowed or in another order.
"""

NOTICES = [
    ("mit", "released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files to deal in the software without restriction",
     ["permission is hereby granted free of charge"]),
    ("mit", "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
     "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
     "furnished to do so, subject to the following conditions", ["merge publish distribute sublicense"]),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or "
     "substantial portions of the Software", ["permission notice shall be included"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission notice "
     "appear in all copies", ["with or without fee"]),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the "
     "authors be held liable for any damages arising from the use of this software",
     ["authors be held liable for any damages"]),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0", ["boost software license"]),
    ("bsd", "Redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met",
     ["redistribution and use in source and binary forms"]),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
     "and the following disclaimer in the documentation and/or other materials provided with the distribution",
     ["redistributions in binary form must reproduce"]),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission",
     ["endorse or promote products derived"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2"]),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain "
     "a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     ["apache org licenses license 2"]),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2",
     ["general public license version 2"]),
    ("gpl-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
     "version", ["gnu general public license", "either version 2 of the license"]),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3",
     ["general public license version 3"]),
    ("gpl-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
     "version", ["gnu general public license", "either version 3 of the license"]),
    ("lgpl", "licensed under the GNU Lesser General Public License", ["lesser general public"]),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
     "published by the Free Software Foundation", ["lesser general public"]),
    ("agpl", "licensed under the GNU Affero General Public License", ["affero general public"]),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
     "published by the Free Software Foundation", ["affero general public"]),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
     "Documentation License", ["free documentation license"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", ["eclipse public license"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution 4"]),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ["creative commons attribution sharealike"]),
    ("cc-by-nd", "licensed under CC BY-ND 4.0", ["cc by nd"]),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
     ["creative commons attribution noderivatives"]),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal", ["cc0"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
     "rights to this work", ["waived all copyright and related"]),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["free and unencumbered software"]),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either "
     "in source code form or as a compiled binary, for any purpose, commercial or non-commercial",
     ["anyone is free to copy"]),
    ("proprietary", "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and "
     "confidential", ["unauthorized copying of this file"]),
]
