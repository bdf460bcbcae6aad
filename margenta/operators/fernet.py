"""Fernet tokens as Spark expressions: AES-128-CBC, signed with HMAC-SHA256.

A token is padded URL-safe base64 of ``0x80 | epoch seconds (8) | IV (16) | ciphertext | HMAC
(32)``. This follows the Fernet specification, so tokens are compatible with other implementations.

Key material is passed to queries as a scalar subquery, never as a literal. This keeps it out of
query plan text, event logs, generated code and error messages.
"""

import base64
import os
import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    col,
    concat,
    expr,
    lit,
    sha2,
    spark_partition_id,
    try_aes_decrypt,
    unhex,
    when,
)

from margenta.sources.tables import create_local_df

KEY_ENV_VAR = "FERNET_KEY"
NEW_KEY_ENV_VAR = "FERNET_NEW_KEY"

HEADER_BYTES = 9
BLOCK_BYTES = 16
SIGNATURE_BYTES = 32
MIN_TOKEN_BYTES = HEADER_BYTES + 2 * BLOCK_BYTES + SIGNATURE_BYTES


class MissingKeyError(ValueError):
    """Raised when no key is passed or set in the environment."""


@dataclass(frozen=True)
class Key:
    """A Fernet key: a 16-byte signing key, then a 16-byte encryption key. Omitted from ``repr``."""

    material: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.material) != 32:
            raise ValueError("a Fernet key is 32 bytes, written in URL-safe base64")

    @property
    def signing(self) -> bytes:
        """The HMAC key."""
        return self.material[:16]

    @property
    def encrypting(self) -> bytes:
        """The AES key."""
        return self.material[16:]


KeyLike = Key | str | bytes | None


def generate_key() -> str:
    """Generate a random URL-safe base64 key for use as an argument or environment variable."""
    return base64.urlsafe_b64encode(secrets.token_bytes(32)).decode("ascii")


def resolve_key(key: KeyLike = None, env_var: str = KEY_ENV_VAR) -> Key:
    """Resolve a ``Key`` or URL-safe base64 key, falling back to the environment variable."""
    if isinstance(key, Key):
        return key
    encoded_key = key or os.environ.get(env_var)
    if not encoded_key:
        raise MissingKeyError(f"no encryption key: pass one or set {env_var}")
    return Key(base64.urlsafe_b64decode(encoded_key))


def _secret_subquery(spark: SparkSession, value: bytes) -> Column:
    return create_local_df(spark, [(value,)], "secret binary").scalar()


def _hmac_sha256(spark: SparkSession, key: Key, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) by hashing with the inner pad, then the outer pad."""
    key_block = key.signing.ljust(64, b"\0")
    for pad in (0x36, 0x5C):
        padded_key = _secret_subquery(spark, bytes(byte ^ pad for byte in key_block))
        message = unhex(sha2(concat(padded_key, message), 256))
    return message


def seal(
    df: DataFrame, input_col: str, output_col: str, key: KeyLike = None
) -> DataFrame:
    """Encrypt a binary or string column to Fernet tokens in ``output_col``, preserving nulls."""
    key, spark = resolve_key(key), df.sparkSession
    # ``aes_encrypt`` gets its IV from the JVM's secure random generator, but Spark treats it as
    # deterministic. This always-true, nondeterministic condition stops the optimizer from
    # evaluating the cipher once for the signature and again for the token.
    plaintext = when(spark_partition_id() >= 0, col(input_col).cast("binary"))
    payload = aes_encrypt(
        plaintext, _secret_subquery(spark, key.encrypting), lit("CBC")
    )
    header = expr(
        "concat(X'80', unhex(lpad(hex(unix_seconds(current_timestamp())), 16, '0')))"
    )
    signed_token = concat("_unsigned", _hmac_sha256(spark, key, col("_unsigned")))
    url_safe_sql = (
        r"replace(replace(replace(base64(_signed), '\r\n', ''), '+', '-'), '/', '_')"
    )
    return (
        df.withColumn("_unsigned", concat(header, payload))
        .withColumn("_signed", signed_token)
        .withColumn(output_col, expr(url_safe_sql))
        .drop("_unsigned", "_signed")
    )


def try_decrypt(
    df: DataFrame, input_col: str, output_col: str, key: KeyLike = None
) -> DataFrame:
    """Decrypt a token column to bytes in ``output_col``, returning null for invalid tokens.

    The format and signature are validated before decryption. No TTL is enforced.
    """
    key, spark = resolve_key(key), df.sparkSession
    token_sql = f"string({input_col})"
    decoded_sql = (
        f"try_to_binary(replace(replace({token_sql}, '-', '+'), '_', '/'), 'base64')"
    )
    # Spark's decoder accepts whitespace and missing padding. A length check rejects both and is
    # much cheaper than matching a regular expression against the whole token.
    padding_sql = "pmod(-length(_token), 3)"
    is_well_formed = expr(f"""
        length(_token) >= {MIN_TOKEN_BYTES} AND substring(_token, 1, 1) = X'80'
        AND (length(_token) - {MIN_TOKEN_BYTES}) % {BLOCK_BYTES} = 0
        AND octet_length({input_col}) = (length(_token) + {padding_sql}) DIV 3 * 4
        AND endswith({token_sql}, repeat('=', {padding_sql}))
        AND NOT contains({token_sql}, '+') AND NOT contains({token_sql}, '/')""")
    unsigned_sql = f"substring(_token, 1, length(_token) - {SIGNATURE_BYTES})"
    signature = expr(f"substring(_token, -{SIGNATURE_BYTES})")
    is_authentic = is_well_formed & (
        _hmac_sha256(spark, key, expr(unsigned_sql)) == signature
    )
    payload = expr(f"substring({unsigned_sql}, {HEADER_BYTES + 1})")
    plaintext = try_aes_decrypt(
        payload, _secret_subquery(spark, key.encrypting), lit("CBC")
    )
    return (
        df.withColumn("_token", expr(decoded_sql))
        .withColumn(output_col, when(is_authentic, plaintext))
        .drop("_token")
    )


def unseal(
    df: DataFrame, input_col: str, output_col: str, key: KeyLike = None
) -> DataFrame:
    """Decrypt like ``try_decrypt``, but fail the query on a tampered token or wrong key."""
    check_sql = (
        f"CASE WHEN _plain IS NULL AND {input_col} IS NOT NULL"
        " THEN raise_error('a token is altered or was sealed under another key') ELSE _plain END"
    )
    return (
        try_decrypt(df, input_col, "_plain", key)
        .withColumn(output_col, expr(check_sql))
        .drop("_plain")
    )
