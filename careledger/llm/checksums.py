"""Checksum and format validators that distinguish real credentials from false positives."""

import base64
import binascii
import hashlib
import re
import string
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 generator coefficients, from BIP 173.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Initial value and generator polynomial of the CRC-24 in OpenPGP ASCII armour, from RFC 4880.
CRC24_START, CRC24_GENERATOR = 0xB704CE, 0x1864CFB


def ends_in_crc32(token: str) -> bool:
    """Check whether a ``prefix_body`` token ends in the six-character Base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(token: str) -> bool:
    """Check whether a string has a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    values = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for value in [*values, *map(BECH32.index, data)]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def is_whole_key(pem: str) -> bool:
    """Check whether a PEM block contains an OpenSSH key or a DER sequence that matches its declared length."""
    raw = _decode_base64(re.sub(r"\\[nr]", "", pem.split("-----")[2]))
    if len(raw) < 2 or raw[0] != 0x30:
        return raw.startswith(b"openssh-key-v1\0")
    length_bytes = max(raw[1] - 0x80, 0)
    declared_length = (
        int.from_bytes(raw[2 : 2 + length_bytes]) if length_bytes else raw[1]
    )
    return len(raw) == 2 + length_bytes + declared_length


def is_sound_armour(armour: str) -> bool:
    """Check whether OpenPGP armour starts with a packet and matches its CRC-24, if any (newer writers omit it)."""
    lines = [
        line.strip()
        for line in armour.split("\n")
        if ": " not in line and "-----" not in line
    ]
    raw = _decode_base64("".join(line for line in lines if not line.startswith("=")))
    checksums = {
        int.from_bytes(_decode_base64(line[1:]))
        for line in lines
        if line.startswith("=") and len(line) == 5
    }
    return raw[:1] >= b"\x80" and checksums <= {crc24(raw)}


def names_its_algorithm(token: str) -> bool:
    """Check whether a JWT header contains the ``alg`` field required by RFC 7515."""
    return bool(re.search(rb'"alg"\s*:\s*"', _decode_base64(token.partition(".")[0])))


def crc24(data: bytes) -> int:
    """Compute the CRC-24 checksum used in OpenPGP ASCII armour."""
    crc = CRC24_START
    for byte in data:
        crc ^= byte << 16
        for _ in range(8):
            crc = (crc << 1) ^ (CRC24_GENERATOR * (crc >> 23))
    return crc


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64 with optional padding and line breaks. Return empty bytes if malformed."""
    try:
        return base64.urlsafe_b64decode(text + "==")
    except binascii.Error:
        return b""


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
