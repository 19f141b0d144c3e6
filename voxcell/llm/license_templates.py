"""Wordings by which texts name their license, as templates.

``<<optional>> ... <<end>>`` encloses words that may be missing, and ``<<any 0-8>>`` stands for that many words of any
kind, such as a holder's name. All else must be there word for word; case, punctuation and line ends don't matter.
"""

#: Short statements, by label.
STATEMENTS = {
    "mit": ["under the MIT License"],
    "apache-2": ["Apache License, Version 2"],
    "cc-by-nc": ["CC BY-NC"],
}

#: Notices and whole licenses with optional and replaceable parts, by label.
NOTICES = {
    "gpl": [
        "GNU General Public License <<optional>>as published by the Free Software Foundation<<end>> <<optional>>either<<end>>"
        " version <<any 1-1>>",
    ],
    "lgpl": [
        "GNU Lesser General Public License <<any 0-8>> version <<any 1-1>>",
        "GNU Library General Public License <<any 0-8>> version <<any 1-1>>",
    ],
    "agpl": ["GNU Affero General Public License <<any 0-8>> version <<any 1-1>>"],
    "mpl-2": [
        "subject to the terms of the Mozilla Public License, v 2.0",
        "subject to the terms of the Mozilla Public License, version 2.0",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at <<any 1-12>> Unless required by applicable law or agreed"
        " to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
    ],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial <<optional>>2.0<<end>> <<optional>>2.5<<end>> <<optional>>3.0<<end>>"
        " <<optional>>4.0<<end>> <<optional>>Generic<<end>> <<optional>>Unported<<end>> <<optional>>International<<end>>"
        " <<optional>>Public<<end>> License",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be included in all copies"
        " or substantial portions of the Software.",
    ],
    "isc": [
        "Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without"
        " fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: <<optional>>1<<end>> Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer. <<optional>>2<<end>> Redistributions in binary form"
        " must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"
        " and/or other materials provided with the distribution.",
    ],
}
