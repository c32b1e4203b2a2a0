"""Checksum validators for published credential formats, used to filter out false positives."""

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def crc32_in_base62(token: str) -> bool:
    """Check that the last six characters are the base62-encoded CRC-32 of the rest."""
    return zlib.crc32(token[:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def crc32_in_hex(token: str) -> bool:
    """Check that the hex after the last underscore is the little-endian CRC-32 of the prefix."""
    payload, _, checksum = token.rpartition("_")
    return zlib.crc32(payload.encode()).to_bytes(4, "little").hex() == checksum


def base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32(token: str) -> bool:
    """Validate the checksum of a Bech32 string: human-readable part, separator ``1``, data."""
    hrp, _, data = token.lower().rpartition("1")
    hrp_bytes = hrp.encode()
    values = [*(byte >> 5 for byte in hrp_bytes), 0, *(byte & 31 for byte in hrp_bytes)]
    remainder = 1
    for value in values + [BECH32.index(char) for char in data]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1


def luhn(digits: str) -> bool:
    """Check that a number ends in a valid Luhn check digit."""
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _decode_base_n(text: str, digits: str) -> int:
    return reduce(lambda acc, digit: acc * len(digits) + digits.index(digit), text, 0)
